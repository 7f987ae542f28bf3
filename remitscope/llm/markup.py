"""Strip the markup from a web page and split its text into lines.

Every block element starts a new line. Each line tracks its enclosing elements, so boilerplate that
the markup identifies as a menu, advert or comment can be excluded. Malformed markup is parsed
roughly as a browser would parse it, and never raises an error.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Block elements start a new line; void elements have no content.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Document-level tags, which carry no layout information.
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Elements that are implicitly closed by the next start tag of the same name.
_AUTO_CLOSED_TAGS = frozenset(("a", "dd", "dt", "li", "option", "td", "th", "tr"))
# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form header label menu nav object select svg
    template video""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disqus foot footer gdpr header masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related replies reply
    respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Words indicating that a class describes the article or its layout, as in ``content-with-sidebar``.
_CONTENT_WORDS = frozenset("category has no tag with without".split())
_HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

_TOKEN_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe|noframes)(?![\w-]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
        | [!?/][^>]*(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Matches the words in a name like ``sideBar-2``, but nothing in a generated name like ``x7ad3f``.
_NAME_WORD_PATTERN = re.compile(
    r"(?:(?<![^\W_])[a-z]+|[A-Z][a-z]+|[A-Z]+)(?=\d?(?![a-z\d]))"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``kind`` is its class attribute and ``is_furniture`` flags boilerplate."""

    tag: str
    parent: Element | None
    kind: str = ""
    is_furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    in_heading: bool = False


class Line(NamedTuple):
    """The text of one block, and its character count excluding link text."""

    text: str
    plain_chars: int
    block: Element


def extract_text_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's lines and its elements (parents first), excluding boilerplate from both."""
    raw_lines, elements = _parse(html)
    boilerplate = _find_boilerplate(raw_lines, elements)
    enclosing_block = {None: elements[0]}
    for element in elements:
        enclosing_block[element] = (
            element if element.tag in _BLOCK_TAGS else enclosing_block[element.parent]
        )

    lines = []
    for fragments in raw_lines:
        fragments = [
            (text, element) for text, element in fragments if element not in boilerplate
        ]
        if text := _normalize_whitespace("".join([text for text, _ in fragments])):
            link_texts = [
                fragment
                for fragment, parent in fragments
                if parent.in_link and not parent.in_heading
            ]
            link_chars = sum(
                len(_normalize_whitespace(link_text)) + 1 for link_text in link_texts
            )
            lines.append(
                Line(
                    text,
                    max(len(text) - link_chars, 0),
                    enclosing_block[fragments[0][1]],
                )
            )
    return lines, [element for element in elements if element not in boilerplate]


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def _parse(html: str) -> tuple[list[list[tuple[str, Element]]], list[Element]]:
    """Parse HTML into the ``(text, element)`` fragments of each line and a list of all elements."""
    current = Element("body", None)
    elements, lines, open_counts = [current], [[]], {}

    def close_element(tag: str) -> None:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_counts[closed.tag] -= 1
            if closed.tag == tag:
                return

    position = 0
    for token in _TOKEN_PATTERN.finditer(html):
        if token.start() > position:
            lines[-1].append(
                (_decode_entities(html[position : token.start()]), current)
            )
        position = token.end()
        _, is_end_tag, tag, attributes = token.groups()
        if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
            continue
        if tag in _BLOCK_TAGS and lines[-1]:
            lines.append([])
        if is_end_tag:
            if open_counts.get(tag) and (
                tag in _BLOCK_TAGS or not _is_misnested_end_tag(tag, current)
            ):
                close_element(tag)
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            if tag in _BLOCK_TAGS and open_counts.get("p"):
                close_element("p")
            if tag in _AUTO_CLOSED_TAGS and current.tag == tag:
                close_element(tag)
            current = _build_element(tag, attributes, current)
            elements.append(current)
            open_counts[tag] = open_counts.get(tag, 0) + 1
    lines[-1].append((_decode_entities(html[position:]), current))
    return lines, elements


def _is_misnested_end_tag(tag: str, current: Element) -> bool:
    """Return whether an inline end tag, as in ``<b><p></b>``, must leave the current block open."""
    return current.tag in _BLOCK_TAGS and tag != "a" and tag not in _BOILERPLATE_TAGS


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except (
        ValueError
    ):  # Raised for a numeric character reference with thousands of digits.
        return text


def _build_element(tag: str, raw_attributes: str, parent: Element) -> Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS
    if attrs:
        for name in " ".join(
            [attrs.get(key, "") for key in ("class", "id", "role")]
        ).split():
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            if not words & _CONTENT_WORDS and parent.tag not in ("code", "pre"):
                boilerplate_markers |= words & _BOILERPLATE_WORDS
        is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        if is_hidden or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
            boilerplate_markers.add("hidden")
    if parent.in_article:
        boilerplate_markers.discard(
            "header"
        )  # A header inside an article contains its headline.
    return Element(
        tag,
        parent,
        kind=attrs.get("class", ""),
        is_furniture=bool(boilerplate_markers),
        in_article=parent.in_article
        or tag in ("article", "main")
        or attrs.get("role") == "main",
        in_link=parent.in_link or (tag == "a" and "href" in attrs),
        in_heading=parent.in_heading or tag in _HEADING_TAGS,
    )


def _find_boilerplate(
    lines: list[list[tuple[str, Element]]], elements: list[Element]
) -> set[Element]:
    """Return boilerplate elements and their descendants, exempting wrappers of the article."""
    n_chars = dict.fromkeys(elements, 0)
    wrappers = set()
    for fragments in lines:
        for text, element in fragments:
            n_chars[element] += len(text.strip())
    for element in reversed(elements[1:]):
        n_chars[element.parent] += n_chars[element]
        if element in wrappers or element.tag in ("h1", "main"):
            wrappers.update((element, element.parent))

    boilerplate = set()
    for element in elements:
        wraps_article = (
            element in wrappers and 2 * n_chars[element] > n_chars[elements[0]]
        )
        if element.parent in boilerplate or (
            element.is_furniture and not wraps_article
        ):
            boilerplate.add(element)
    return boilerplate

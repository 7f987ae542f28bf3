"""Extract the main text of web pages using the line-block distribution.

With its markup stripped, a page is a sequence of lines, with blank lines between layout regions.
Text lengths are summed over a sliding window of lines. An article appears as a *surge* of that sum
above a threshold, and ends where the sum drops to zero (Chen, "General web page text extraction
based on the line-block distribution function", 2010).

Pages are processed independently, so the job is a single scan with no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitscope.llm.markup import Element, Line, extract_text_lines
from remitscope.llm.tasks import make_arrow_udf

# Score multipliers for text that is marked up as an article, or that is under the headline.
_ARTICLE_ADVANTAGE = 8
_HEADLINE_ADVANTAGE = 4
_CONTAINER_TAGS = ("center", "div", "section", "td")


def extract_main_text(
    pages: DataFrame, window: int = 3, surge_chars: int = 80
) -> DataFrame:
    """Replace ``html`` with ``text`` (see :func:`main_text`) and ``n_chars`` (in code points).

    A null or empty page produces an empty text. Pages are never truncated, and each row is
    processed independently. Other columns are preserved unless named ``text`` or ``n_chars``.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        raw_pages = html.cast(pa.binary()).fill_null(b"").to_pylist()
        texts = [
            main_text(page.decode(errors="replace"), window, surge_chars)
            for page in raw_pages
        ]
        return pa.array(texts, pa.string())

    extracted = pages.withColumn(
        "text", make_arrow_udf(extract_batch, "string")("html")
    ).drop("html")
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(html: str, window: int = 3, surge_chars: int = 80) -> str:
    """Return the article's text blocks, decoded, whitespace-normalized and joined by spaces.

    The dense span with the most weighted text is selected as the article, with ties going to the
    first. Other spans in the same layout region are also included. If no window reaches
    ``surge_chars``, the largest window sum is used as the threshold.
    """
    lines, elements = extract_text_lines(html)
    regions = _assign_layout_regions(lines, elements)

    padded_lines: list[Line | None] = []
    for line in lines:
        if padded_lines and regions[padded_lines[-1].block] != regions[line.block]:
            padded_lines += [None] * window
        padded_lines.append(line)
    lengths = [_effective_length(line) for line in padded_lines]

    spans = list(find_dense_regions(lengths, window, surge_chars))
    if not spans:
        return ""
    headlines = {
        span: headline_idx
        for span in spans
        if (headline_idx := _find_headline(padded_lines, span, window)) is not None
    }

    def score_span(span: range) -> int:
        boost = _HEADLINE_ADVANTAGE if span in headlines else 1
        return boost * sum(lengths[span.start : span.stop])

    best_span = max(spans, key=score_span)
    selected_indices = {headlines.get(best_span, best_span.start)}
    for span in spans:
        if (
            regions[padded_lines[span.start].block]
            == regions[padded_lines[best_span.start].block]
        ):
            selected_indices.update(span)
    return " ".join([padded_lines[i].text for i in sorted(selected_indices)])


def find_dense_regions(
    lengths: list[int], window: int, surge_chars: int
) -> Iterator[range]:
    """Yield each line range whose window sum reaches the threshold, up to where it drops to 0.

    A range starts at the line where the sum became non-zero, so a short headline stays with the
    paragraphs that follow it.
    """
    prefix_sums = [0] * window + list(accumulate(lengths + [0] * window))
    window_sums = [
        end_sum - start_sum
        for start_sum, end_sum in zip(prefix_sums, prefix_sums[window:])
    ]
    threshold = max(min(surge_chars, max(window_sums)), 1)
    start, reached_threshold = 0, False
    for window_end, window_sum in enumerate(window_sums):
        if window_sum == 0:
            if reached_threshold:
                yield range(start, window_end - window + 1)
            start, reached_threshold = window_end + 1, False
        reached_threshold = reached_threshold or window_sum >= threshold


def _effective_length(line: Line | None) -> int:
    """Return a line's weighted length. Lines that are mostly link text count as blank."""
    if not line or 3 * line.plain_chars <= len(line.text):
        return 0
    return line.plain_chars * (_ARTICLE_ADVANTAGE if line.block.in_article else 1)


def _find_headline(
    padded_lines: list[Line | None], span: range, window: int
) -> int | None:
    """Return the index of an ``h1`` line within the span or just before it, if there is one."""
    candidates = [*span, *range(max(span.start - window - 1, 0), span.start)]
    return next(
        (
            i
            for i in candidates
            if padded_lines[i] and padded_lines[i].block.tag == "h1"
        ),
        None,
    )


def _assign_layout_regions(
    lines: list[Line], elements: list[Element]
) -> dict[Element, Element]:
    """Map each element to its layout region. Regions are later separated by blank lines.

    An article, or a container with a substantial share of its text in direct child paragraphs, is a
    content root: its whole subtree is one region. Elsewhere, each multi-line container is a region.
    Siblings with the same class share a region, unless one of them is a list of links, which
    indicates that the class is generic.
    """
    n_lines, n_blank, n_chars, paragraph_chars = (Counter() for _ in range(4))
    for line in lines:
        n_lines[line.block] += 1
        n_blank[line.block] += not _effective_length(line)
        n_chars[line.block] += line.plain_chars
        paragraph_chars[line.block.parent] += line.plain_chars * (line.block.tag == "p")
    for element in reversed(elements):
        for totals in (n_lines, n_blank, n_chars):
            totals[element.parent] += totals[element]
    containers = {
        e
        for e in elements
        if e.tag == "main" or (e.tag in _CONTAINER_TAGS and n_lines[e] > 1)
    }
    generic_selectors = {
        (e.tag, e.kind) for e in containers if 2 * n_blank[e] > n_lines[e]
    }

    body = elements[0]
    regions = {body: body}
    sibling_groups = {}
    content_elements = set()
    for element in elements[1:]:
        has_prose = 4 * paragraph_chars[element] > n_chars[element]
        is_content_root = element.tag == "article" or (
            element in containers and has_prose
        )
        selector = element.tag, element.kind
        can_merge_siblings = selector not in generic_selectors and (
            element.kind or element.tag == "section"
        )
        if element.parent in content_elements or not (
            is_content_root or element in containers
        ):
            regions[element] = regions[element.parent]
        elif element in containers and can_merge_siblings:
            regions[element] = sibling_groups.setdefault(
                (regions[element.parent], selector), element
            )
        else:
            regions[element] = element
        if is_content_root or element.parent in content_elements:
            content_elements.add(element)
    return regions

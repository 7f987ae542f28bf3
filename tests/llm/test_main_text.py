"""Tests for main-text extraction from HTML. All pages defined here are synthetic."""

import html
import re
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from remitscope.llm import queries
from remitscope.llm.main_text import extract_main_text, main_text, find_dense_regions
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import table

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower town stood in brown water. "
    * 2
)
SECOND_PARAGRAPH = "Nobody was hurt, but the mill will stay closed until its cellars have been pumped dry."
ARTICLE_TEXT = f"Flood {FIRST_PARAGRAPH}Yes. {SECOND_PARAGRAPH} End."
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
COMMENT_TEXT = "I was there and saw it all, and let me tell you that it was much worse than they write. "
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}</a></li>' for n in range(9)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1></header><nav>{LINKS_HTML}</nav><main><article><header>
        <h1>Flood</h1></header>{BODY_HTML}<footer>Filed under weather</footer></article>
        <section id="comments"><article><p>{COMMENT_TEXT * 9}</p></article></section></main>
        <aside><article><p>{COMMENT_TEXT}</p></article></aside><footer>{COMMENT_TEXT}</footer>""",
    "classes": f"""<div class="cookie-notice">{COMMENT_TEXT}</div><div class="page has-sidebar">
        <div class="post"><h1>Flood</h1>{BODY_HTML}</div>
        <div id="sideBar"><p>{COMMENT_TEXT * 9}</div></div>""",
    "no hints": f"""<div><ul>{LINKS_HTML}</ul></div><div>{COMMENT_TEXT}</div><div><h1>Flood</h1>{BODY_HTML}</div>
        <div><h3>Readers say</h3><p>{COMMENT_TEXT * 3}</p><p>{COMMENT_TEXT * 3}</p></div>
        <div>{COMMENT_TEXT}</div>""",
    "generated names": f"""<div class="q1"><p>{COMMENT_TEXT}</p><div class="x7ad3f"><h2>Flood</h2>{BODY_HTML}
        </div><div class="zz"><p>Readers say<p>{COMMENT_TEXT}</div></div>""",
    "one class for all": f"""<div class="box"><ul>{LINKS_HTML}</ul></div><div class="box"><h1>Flood</h1>
        {BODY_HTML}</div><div class="box"><p>Readers say<p>{COMMENT_TEXT}</div>""",
    "teasers": f"<div><h1>Flood</h1>{BODY_HTML}</div><div><article><p>{COMMENT_TEXT}</article></div>",
    "headline apart": f"<div><h1>Flood</h1><div>{BODY_HTML}</div></div><div><p>{COMMENT_TEXT}<p>Bye</div>",
    "table": f"""<table><tr><td><ul>{LINKS_HTML}</ul><td><b>Flood</b><br>{FIRST_PARAGRAPH}<br><br>Yes.<br>{SECOND_PARAGRAPH}
        <br>End.<td>Buy boots<br>{COMMENT_TEXT}</table>""",
    "sections": f"""<div><section><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>Yes.</section><div class="ad">Buy</div>
        <section><p>{SECOND_PARAGRAPH}<p>End.</section></div><div>{COMMENT_TEXT}</div>""",
    "one line each": f"""<div>{COMMENT_TEXT}</div><div><div>Flood</div><div>{FIRST_PARAGRAPH}</div><div>Yes.</div>
        <div>{SECOND_PARAGRAPH}</div><div>End.</div></div>""",
    "flat": f"<ul>{LINKS_HTML}</ul><H1><a href='/'>Flood</a></H1>{BODY_HTML}<ul>{LINKS_HTML}</ul><p>Imprint",
    "all in a form": f"<form><div><h1>Flood</h1>{BODY_HTML}</div><button>Send</button></form>",
    "interrupted": f"""<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><aside>{COMMENT_TEXT}</aside><p>Yes.
        <p>{SECOND_PARAGRAPH}<form><label>Mail</label>{COMMENT_TEXT}</form><p hidden>No</p>
        <div class="ad">Buy</div><p>End.""",
}
HTML_FRAGMENTS = re.findall(r"<[^>]*>|\w{5}", "".join(LAYOUTS.values())) + [*"<>\"'=&"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = (
        f"<!DOCTYPE html><html><head><title>Daily</title></head><body>{LAYOUTS[layout]}"
    )
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x4E2D; &amp;amp; &nosuch;",
            "a&b <i> é中 &amp; &nosuch;",
        ),
        (
            "<p> in<b>line</b>\n\t<a href='x>y'>link</a>, then<br>break",
            "inline link, then break",
        ),
        ('<script>var a = "</p><p>x";</script><style>p{}</style><!-- <p>y -->z', "z"),
        ("<p>1 < 2 and 3 > 2<p>cut <a hre", "1 < 2 and 3 > 2 cut"),
        ("<p>kept<script>never closed", "kept"),
        (f"<nav>{COMMENT_TEXT}</nav><ul>{LINKS_HTML}</ul>", ""),
        ("", ""),
    ],
)
def test_markup_is_stripped(page, text):
    assert main_text(page) == text


def test_dense_region_spans_from_density_rise_to_drop():
    lengths = [9, 0, 0, 0, 5, 0, 50, 40, 0, 0, 3, 0, 0, 0, 70, 0, 0, 0, 99]
    assert list(find_dense_regions(lengths, window=3, surge_chars=80)) == [
        range(4, 11),
        range(18, 19),
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_malformed_html(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>x", "<a ", '<a b="', "<!--", "<p><b>x", "9"]
)
def test_malformed_pages_take_linear_time(piece):
    start_time = time.process_time()
    main_text("&#" + piece * 50_000)
    assert time.process_time() - start_time < 10


def test_query_extracts_every_sample_article(spark, sample_folder):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = pq.read_table(f"{sample_folder}/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in pages
    ]
    assert_same_rows(
        collect_rows(queries.html_extraction(spark, sample_folder)), expected
    )


def test_edge_case_rows(spark):
    rows = [(None, None), (1, ""), (2, "<p>𝄞é"), (2, "<p>𝄞é"), (3, "<p>word" * 200_000)]
    pages_df = table(spark, rows, page_id=pa.int64(), html=pa.string()).withColumn(
        "text", F.lit(0)
    )
    actual = collect_rows(extract_main_text(pages_df), "page_id", "n_chars")
    assert_same_rows(actual, [(None, 0), (1, 0), (2, 2), (2, 2), (3, 999_999)])
    assert extract_main_text(pages_df.filter("page_id = 9")).collect() == []

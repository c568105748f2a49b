"""Tests for main text extraction from generated pages and handwritten HTML layouts."""

import html
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import random_text, count_rows
from tillcast.llm import queries
from tillcast.llm.html_text import extract_text
from tillcast.llm.kernels.line_blocks import extract_main_text

BLOCKS = [
    "A headline",
    "Short.",
    random_text(1, 90),
    "Yes.",
    random_text(2, 60),
    "The end.",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"<p>{block}</p>\n" for block in BLOCKS[1:])
ARTICLE_HTML = HEADLINE + PARAGRAPHS
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{random_text(i, 4)}</a>" for i in range(12))
    + "</ul>"
)
# Synthetic reader comments, longer than the article itself.
COMMENTS = "".join(
    f"<article><p>{random_text(seed, 150)}</p></article>" for seed in range(20, 24)
)
ADVERT = f"<div class='ad-slot'>{random_text(3, 12)}</div>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments>{COMMENTS}</section></main><aside>{random_text(4, 200)}</aside><footer>{random_text(5, 9)}</footer>",
    "named boxes": f"<div class='page has-sidebar'><div id=cookieNotice>{random_text(4, 80)}</div><div class=post>{ARTICLE_HTML}"
    f"</div><div class=sidebar>{random_text(5, 200)}</div><div class='comment-list'>{COMMENTS}</div></div>",
    "unnamed boxes": f"<div>{LINKS}</div><div>{random_text(4, 10)}</div><div><div>{ARTICLE_HTML}</div><div><p>{random_text(6, 20)}</p>"
    f"{LINKS}</div></div><div><p>{random_text(5, 12)}</p></div>",
    "unnamed comments": f"<div>{ARTICLE_HTML}</div><div>{COMMENTS.replace('article', 'div')}</div>",
    "nested comments": f"<article>{ARTICLE_HTML}{COMMENTS}</article>",
    "meaningless names": f"<div class=c1><p>{random_text(4, 120)}</div><div class=c2>{ARTICLE_HTML}</div>",
    "story in parts": f"<div class=c2>{ARTICLE_HTML.replace('<p>Yes', '</div><div class=c2><p>Yes')}</div>{LINKS}",
    "headline apart": f"<div>{LINKS}</div><div>{HEADLINE}<div>{PARAGRAPHS}</div></div><div>{random_text(5, 12)}</div>",
    "own header": f"<article><header>{HEADLINE}</header><div><div>{PARAGRAPHS}</div></div><footer>Tags</footer>",
    "named header": f"<div class=site-header><h1>Site</h1></div><div class=post><div class=post-header>{HEADLINE}"
    f"<p>Posted today</p></div>{PARAGRAPHS}</div>",
    "misleading name": f"<div class='sidebar-left'><div>{ARTICLE_HTML}</div><div class=sidebar>{random_text(4, 90)}</div></div>",
    "adverts within": f"<div>{ARTICLE_HTML.replace('</p>', '</p>' + ADVERT)}<form><p>{random_text(4, 50)}</p></form></div>",
    "wrapped in a form": f"<form><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><button>Send</button></form>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td><p>{random_text(5, 20)}{LINKS}<tr><td>{random_text(4, 8)}</table>",
    "unclosed": f"<div>{HEADLINE}<p class=promo>Buy now{PARAGRAPHS.replace('</p>', '')}",
    "teasers": f"<article>{ARTICLE_HTML}</article><div><article><h2>Next</h2><p>{random_text(4, 15)}</p></article></div>",
}


def test_extracts_articles_from_generated_pages(spark, chain):
    expected = Counter()
    for page in pq.read_table(f"{chain}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"], page["url"], text, len(text)] += 1
    assert count_rows(queries.page_texts(spark, chain)) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_across_layouts(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><body>{LAYOUTS[layout]}"
    assert extract_main_text(page, 3, 0.4).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>a<b>b</b> <i>c</i>\n\t d&nbsp;&amp;lt; &#233;&#x1F600;</p>",
            "ab c d &lt; é😀",
        ),
        (
            "<p title='a > b'>1 < 2 <!-- <p>no</p> --><SCRIPT>x = '</p>'</SCRIPT>fine",
            "1 < 2 fine",
        ),
        (
            "<p>one<br>two<span hidden>no</span><span style='display: none'>no</span></p>",
            "one\ntwo",
        ),
        (
            "<article><p>See:<p><a href=x>a whole line of link</a></article>",
            "See:\na whole line of link",
        ),
        ("<p>a story <span class=ad>Buy now</span>goes on", "a story goes on"),
        (
            "<h2 id=related-work>Related work</h2><p>There is much.",
            "Related work\nThere is much.",
        ),
        (
            "<pre>x = 1 <span class=hljs-comment># one</span></pre><p class=comment>First!",
            "x = 1 # one",
        ),
        pytest.param(
            f"a&#{'9' * 5000};b &#{'0' * 5000}65; &#{'0' * 9};",
            "a\ufffdb A \ufffd",
            id="long numbers",
        ),
        ("plain text", "plain text"),
        ("<p>cut off<script>never closed", "cut off"),
        ("</div></p>stray<a href='", "stray"),
        (f"<nav>{LINKS}</nav><footer>only furniture</footer>", ""),
    ],
)
def test_strips_markup_and_normalizes_whitespace(page, text):
    assert extract_main_text(page, 3, 0.4) == text


def test_edge_case_rows(spark):
    large_html = "<div>" * 20_000 + "<p>word</p>" * 50_000
    rows = [
        (1, None, "x"),
        (None, "", None),
        (2, "<p>a</p>", "x"),
        (2, "<p>a</p>", "x"),
        (3, large_html, "x"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert count_rows(extract_text(pages)) == {
        (1, ""): 1,
        (None, ""): 1,
        (2, "a"): 2,
        (3, "\n".join(["word"] * 50_000)): 1,
    }
    assert extract_text(pages.limit(0)).count() == 0

"""Tests for HTML text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfscore.llm import queries
from shelfscore.llm.html_text import extract_main_text, extract_article_text
from shelfscore.runtime.session import create_small_df
from tests.support import assert_rows_equal, read_rows

FIRST_PARAGRAPH = "The council met on Monday, argued for hours, and finally agreed to repair the old bridge by the mill."
SECOND_PARAGRAPH = "Work starts in May, will last all summer, and is going to cost rather more than anybody had planned."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_HTML = (
    "<p>" + "Well, I, for one, think, and always thought, otherwise. " * 5 + "</p>"
)
LINKS = (
    "<ul>"
    + '<li><a href="/">Another story, with commas, that you might like to read</a>' * 9
    + "</ul>"
)
HTML_FRAGMENTS = "< > </ <p> </p> <div> </div> <a href> </a> <![ <!-- &# 9 x <li> <td> </html> /".split()


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{COMMENT_HTML}</header><nav>{LINKS}</nav><article>{BODY}</article><footer>{COMMENT_HTML}</footer>",
        f"<div>{SECOND_PARAGRAPH}</div><article>{BODY}</article><article>Next: a teaser</article>",
        f"<div>{LINKS}</div><div>{BODY}</div><div>Imprint</div>",
        f'<div class="post">{BODY}</div><div id="userComments">{COMMENT_HTML * 9}</div><div class=sidebar>{COMMENT_HTML}</div>',
        f'<article><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy now</div><form>Sign up</form><p>{SECOND_PARAGRAPH}{LINKS}</article>',
        f"<div><div><p>{FIRST_PARAGRAPH}</div><div>{LINKS}</div><div><p>{SECOND_PARAGRAPH}</div></div>",
        f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint</table>",
        f'<div class="has-sidebar"><article>{BODY}</article><div class="sidebar">{COMMENT_HTML}</div></div><p>Imprint',
        f'<form id="page"><div class="content">{BODY}</div></form>',
        f'<title>Site</title><script>a = "<p>{FIRST_PARAGRAPH}"</script><!-- {COMMENT_HTML} --><p hidden>Gone</p>{BODY}',
    ],
)
def test_extracts_article_from_varied_layouts(page):
    assert extract_article_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_preserves_block_order_and_strips_inline_markup():
    page = (
        "<article><header><h1>Fish &amp; chips</h1></header><p>un<b>believ</b>able,\n <a href=x>really</a><br>so &#233;"
        f"<p><i>{FIRST_PARAGRAPH}<ul><li>one<li>two</ul><blockquote>Quite.</blockquote>The end</article>"
    )
    assert (
        extract_article_text(page)
        == f"Fish & chips\nunbelievable, really so é\n{FIRST_PARAGRAPH}\none\ntwo\nQuite.\nThe end"
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert all(
        line == line.strip()
        for line in extract_article_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        *[("plain", "plain")] * 2,
        (LINKS, ""),
        ("<div>" * 30_000 + "deep", "deep"),
    ]
    cases += [
        (BODY * 5000, "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 5000)),
        ("<article>a</article><p>b", "a"),
    ]
    schema = "page_id bigint, html string, text string"
    pages = create_small_df(
        spark, [(n or None, page, "clash") for n, (page, _) in enumerate(cases)], schema
    )
    assert_rows_equal(
        extract_main_text(pages),
        [(n or None, text) for n, (_, text) in enumerate(cases)],
    )
    assert extract_main_text(create_small_df(spark, [], schema)).count() == 0


def test_extracts_articles_from_sample_pages(spark, shop):
    expected = []
    for page_id, url, page in read_rows(shop, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, shop), expected)

"""Tests for article extraction from synthetic HTML pages with a range of layouts."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.main_text import extract_main_text, main_text

LINES = [
    "Tides & ferries",
    "The morning ferry left an hour late because the tide had not yet covered the sandbank.",
    "Short one.",
    "Passengers waited in the harbour office, where the timetable hangs beside an old barometer.",
]
HEADLINE = "<h1>Tides &amp; ferries</h1>"
FIRST_PARAGRAPHS = (
    f"<p>{LINES[1].replace(' hour ', '\n  <em>hour</em> ')}</p><p>{LINES[2]}</p>"
)
LAST_PARAGRAPH = f"<p>{LINES[3].replace('timetable', '<a href=/t>time</a>table')}</p>"
ARTICLE_HTML = HEADLINE + FIRST_PARAGRAPHS + LAST_PARAGRAPH
UNCLOSED_TAGS_HTML = ARTICLE_HTML.replace("</p>", "<br>").replace("<p>", "<p><b>")
LINKS = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(8))
LONG_COMMENT_HTML = (
    "<p>"
    + "I disagree with every word of this and will now explain why. " * 20
    + "</p>"
)
NON_ARTICLE_PARAGRAPH = "<p>This is about as long as a paragraph of the article, but it is no part of it.</p>"

LAYOUTS = {
    "semantic": f"""<head><title>Site</title><style>p {{}}</style><script>a = "</p>"</script></head>
        <header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><main><article>{ARTICLE_HTML}</article>
        <section id=comments><article>{LONG_COMMENT_HTML}</article></section></main>
        <aside>{LONG_COMMENT_HTML}</aside><footer>&copy; Site</footer>""",
    "named divs": f"""<div class="cookieNotice">We use cookies.</div>
        <div class="sidebar-layout"><div>{ARTICLE_HTML}<div class=ad-slot>Buy</div></div>
        <div id=sidebar>More</div></div>""",
    "modifiers": f'<div class="text with-comments tag-ads">{ARTICLE_HTML.replace("h1", "h2")}</div>',
    "meaningless names": f"""<div class=a1>{NON_ARTICLE_PARAGRAPH}</div><div class=b2><div class=c3>{HEADLINE}
        {FIRST_PARAGRAPHS}<div class=d4><a href=/buy>Buy now</a></div>{LAST_PARAGRAPH}</div>
        <div class=e5>{f"<div class=f6><a href=/u>Sam</a>{NON_ARTICLE_PARAGRAPH}</div>" * 5}</div></div>""",
    "unnamed divs": f"""<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div>
        <div><ul>{LINKS}</ul></div></div><div>Imprint <a href=/i>here</a></div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Home</a></table>",
    "sections": f"<div>{HEADLINE}<section>{FIRST_PARAGRAPHS}</section><section>{LAST_PARAGRAPH}</section></div>",
    "headline apart": f"<ul>{LINKS}</ul><div>{HEADLINE}<div>{FIRST_PARAGRAPHS}{LAST_PARAGRAPH}</div></div>",
    "interrupted": f"""<article><header>{HEADLINE}</header><div>{FIRST_PARAGRAPHS}</div><!-- ad -->
        <div class=advert>Buy</div><form>Sign up<input></form><p hidden>No</p><ul>{LINKS}</ul>
        <div style="display: none">No</div>{LAST_PARAGRAPH}</article><div>{LONG_COMMENT_HTML}</div>""",
    "anchor": f"<a name=top><div>{ARTICLE_HTML}</div>",
    "own header": f"<header>Site</header><main><header>{HEADLINE}</header>{FIRST_PARAGRAPHS}{LAST_PARAGRAPH}</main>",
    "inside a form": f"<form><ul>{LINKS}</ul><div>{ARTICLE_HTML}</div></form>",
    "unclosed": f"<nav><ul>{LINKS}<article>{UNCLOSED_TAGS_HTML}",
    "cut off": f"<![if x]><![oddity]><div>{ARTICLE_HTML}<img alt='never closed",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n") == LINES


def test_merges_split_article_using_threshold():
    page = f"<ul>{LINKS}</ul><div>{HEADLINE}{FIRST_PARAGRAPHS}</div><ul>{LINKS}</ul><div>{FIRST_PARAGRAPHS}</div>"
    assert extract_main_text(page).split("\n") == LINES[:3] + LINES[1:3]


def test_list_items_blockquotes_and_line_breaks_start_new_blocks():
    page = "<article>a<br>b<ul><li>c<li>d&nbsp; &#x65;</ul>f<blockquote><p>g</blockquote></article>"
    assert extract_main_text(page) == "a\nb\nc\nd e\nf\ng"


@given(
    st.lists(
        st.sampled_from([*"<>/!-[&#; x'pa", "<td>", "</a>", "<article>", "<main>"])
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert all(line == " ".join(line.split()) != "" for line in text.splitlines())


def test_main_text_handles_edge_case_pages(corpus):
    cases = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav>": "",
        "plain text": "plain text",
        "<div>" * 20_000 + "deep": "deep",
        "<p>long</p>" * 30_000: "\n".join(["long"] * 30_000),
        f"<p>&#{'9' * 5_000};": "\ufffd",
    }
    rows = corpus([*cases, *cases]).select("text", main_text("text")).collect()
    assert len(rows) == 2 * len(cases) and dict(rows) == cases
    assert corpus([]).select(main_text("text")).collect() == []


def test_query_returns_article_element_text_for_each_page(spark, larger_data_dir):
    expected = {}
    for page in pq.read_table(f"{larger_data_dir}/pages.parquet").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        text = "\n".join(line for line in lines if line)
        expected[page["page_id"]] = page["url"], text, len(text)
    rows = queries.page_articles(spark, larger_data_dir).collect()
    assert {row.page_id: row[1:] for row in rows} == expected

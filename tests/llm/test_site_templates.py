"""Tests for main text extraction, using synthetic pages and a regex-based reference extractor."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowwarden.llm import queries
from flowwarden.llm.html_tree import Page
from flowwarden.llm.site_templates import extract_main_text
from flowwarden.operators.reshape import create_small_dataframe
from tests.support import assert_rows, read_arrow

FRAGMENTS = "<p> </p> <nav> </nav> <article> <h1> <a> </a> <b> </b> <li> < > <!-- ' = & x".split()


def extract_page_texts(spark, pages):
    """Return the main text of each ``(url, html)`` pair, in input order."""
    pages_df = create_small_dataframe(
        spark,
        ((page_id, *page) for page_id, page in enumerate(pages)),
        "id int, url string, html string",
    )
    result_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS host", "2 AS others", "3 AS text", "4 AS `a.b`")
    )
    assert result_df.columns == ["id", "url", "host", "others", "a.b", "text"]
    return [row.text for row in sorted(result_df.collect())]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;lt; b&nbsp;&#x41;\n\t c<p>d<b>e</b> <i>f</i><br>g",
            "a &lt; b A c\nde f\ng",
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- <p>c -->1 < 2',
            "1 < 2",
        ),
        ("<P TITLE='a > b'>one</P><UL><LI>two<LI>three</UL>", "one\ntwo\nthree"),
        (
            "<header><h1>Site</h1></header><nav>m</nav>body<aside>s</aside><footer>f</footer>",
            "body",
        ),
        (
            '<div id="cookieBar">c</div><div class="x top-ad">a</div><div class="shadow">kept</div>',
            "kept",
        ),
        (
            '<p hidden>h</p><p style="display: none">h</p><div role="search">s</div><p>kept',
            "kept",
        ),
        ("<div>intro</div><article>story<form>mail</form></article>", "story"),
        (
            "<article><header><h1>Title</h1>by <b>me</b></header><p>story</article>",
            "Title\nstory",
        ),
        (
            '<article>story</article><div class="comments"><article>a much longer reply</article></div>',
            "story",
        ),
        (
            '<form><div class="has-sidebar"><h1>Title</h1><p>story</div></form>',
            "Title\nstory",
        ),
        (
            '<div class="sidebar-layout"><main>story</main><div>extra</div></div>',
            "story",
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">Blog</a></div><p>see <a href=/x/>this</a>',
            "see this",
        ),
        (
            "<div>Buy now</div><div><h1>Title</h1><p>a long enough story</div>",
            "Title\na long enough story",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></span>d<p class='",
            "a\nb\nc\nd",
        ),
    ],
)
def test_extracts_main_text_from_markup(markup, text):
    assert Page(markup).main_text() == text


@settings(deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_normalised_whitespace(fragments):
    text = Page("".join(fragments)).main_text()
    assert text == "\n".join(
        " ".join(line.split()) for line in text.splitlines() if line.strip()
    )


def test_large_and_deeply_nested_pages_are_not_truncated():
    assert Page("<div><b>" * 30_000 + "deep").main_text() == "deep"
    assert (
        Page("<p>line " * 50_000 + "&#" + "9" * 5000).main_text().count("line")
        == 50_000
    )


def test_boilerplate_removal_is_scoped_to_host(spark):
    def make_page(page_id):
        return f'<div class="x{page_id}"><p>Our  shop</p><p>Open daily</p></div><div><p>Story {page_id}</p></div>'

    urls = [
        "http://shop.test/a",
        "https://WWW.shop.test:8080/b",
        "//me@shop.test?c",
        "http://other.test/",
        None,
    ]
    texts = extract_page_texts(
        spark, [(url, make_page(page_id)) for page_id, url in enumerate(urls)]
    )
    assert texts == [f"Story {n}" for n in range(3)] + [
        f"Our shop\nOpen daily\nStory {n}" for n in (3, 4)
    ]


def test_removes_only_sitewide_boilerplate_from_article_elements(spark):
    articles = [
        f"A story with the number {n}" + "\nA popular saying" * (n % 2)
        for n in range(10)
    ]
    pages = [
        ("http://a.test", f"<article><p>{article.replace(chr(10), '<p>')}<p>Follow us")
        for article in articles
    ]
    assert extract_page_texts(spark, pages) == articles


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    duplicates = [
        (f"http://a.test/?visit={n}", f'<div class="ad">{n}</div><p>The story')
        for n in range(20)
    ]
    near_duplicates = [
        ("http://b.test", f"<article><p>The same long story<p>{n}") for n in range(20)
    ]
    texts = extract_page_texts(spark, duplicates + near_duplicates)
    assert texts == ["The story"] * 20 + [
        f"The same long story\n{n}" for n in range(20)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    pages = [
        (None, None),
        ("no url", ""),
        ("http://a.test", None),
        ("http://a.test", "﻿plain text"),
    ]
    assert (
        extract_page_texts(spark, pages) == ["", "", "", "plain text"]
        and extract_page_texts(spark, []) == []
    )


def test_report_matches_regex_extracted_articles(spark, large_dir):
    expected = []
    for page in read_arrow(large_dir, "pages").to_pylist():
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"(?s)<article>(.*)</article>", page["html"])[1],
        )
        lines = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.main_texts(spark, large_dir), expected)

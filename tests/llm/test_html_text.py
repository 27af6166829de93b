"""Tests for main-text extraction on synthetic HTML pages."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import html_text
from orderloom.llm.html_text import main_text, with_main_text
from orderloom.llm.queries import page_texts
from orderloom.tables import read_table
from tests.llm.texts import LONG_TEXT, prose, with_conflicting_columns
from tests.support import assert_records_equal, rows

A, B, C, LONG_COMMENT = (
    prose(*args).replace("\n", " ") for args in enumerate((60, 90, 40, 900))
)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p>"
EXPECTED = f"Title\n\n{A}\n\nYes.\n\n{B}"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article>"
        f"<aside>{C}</aside><div>{C}</div><footer>{C}</footer>",
        f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div><div><b>See</b> <ul>{LINKS}</ul></div>"
        '</div><div><a href="/">Home</a> | <a href="/i">Imprint</a></div>',
        f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<tr><td>&copy; 2024</table>",
        f'<div id="cookieNotice">{C}</div><div class="post">{ARTICLE_HTML}</div>'
        f'<section class="user-comments"><article><p>{LONG_COMMENT}</article></section>',
        f'<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div><div role="complementary">{C}</div>',
        f"<article><header><h1>Title</h1></header><section><p>{A}<div class='ad'>{C}</div>"
        f"<p>Yes.<form><label>Mail</label><input></form></section><p>{B}<ul>{LINKS}</ul></article>",
        f"<head><title>{C}</title><style>p {{}}</style><script>x = '<p>{C}'</script></head>"
        f"<!-- <p>{C}</p> -->{ARTICLE_HTML}<p hidden>{C}<p style='display: none'>{C}",
        f"<div>Log in</div><div><h1>Title</h1><div><p>{A}<p>Yes.<p>{B}</div></div><div>Top</div>",
        f"<div>Log in</div><main><h1>Title</h1><div><p>{A}</div><p>Yes.<div><p>{B}</div></main>",
        f'<article class="post has-comments tag-social">{ARTICLE_HTML}<article>{LONG_COMMENT}</article>',
    ],
    ids=[
        "semantic",
        "plain-divs",
        "table",
        "comments",
        "wrapped",
        "interrupted",
        "unseen",
        "title-apart",
        "main",
        "described",
    ],
)
def test_extracts_only_main_content(page):
    assert main_text(page) == EXPECTED


def test_keeps_second_section_that_meets_density_threshold():
    sparse_html = "<div><div>a</div><div>b</div><div>c</div></div>"
    page = f"{sparse_html}<div><p>{A}<p>{B}</div>{sparse_html}<div><p>{C}<p>{A}</div>{sparse_html}"
    assert main_text(page) == "\n\n".join([A, B, C, A])


def test_density_threshold_removes_unmarked_teasers():
    teaser = '<div><h3>Read next</h3><a href="/next">Another story that you may like</a></div>'
    page = (
        f"<article><h1>Title</h1><p>{A}</p>{teaser}<div>Yes.</div><p>{B}</p></article>"
    )
    assert main_text(page) == EXPECTED


@pytest.mark.parametrize(
    ("part", "text"),
    [
        ('<h2 id="related-work">Related work</h2>', "Related work"),
        (
            '<pre><code>x = 1 <span class="comment"># why</span></code></pre>',
            "x = 1 # why",
        ),
        ('<table><tr class="header"><th>Year<tr><td>2024</table>', "Year\n\n2024"),
    ],
    ids=["heading", "listing", "table"],
)
def test_keeps_content_with_boilerplate_like_id_or_class(part, text):
    assert (
        main_text(f"<div>{ARTICLE_HTML}{part}<p>{C}</div>")
        == f"{EXPECTED}\n\n{text}\n\n{C}"
    )


def test_text_density_matches_formula():
    node = html_text._Node("div", None)
    node.chars, node.tags, node.link_chars, node.links = 200, 5, 40, 2
    node.rate(page_link_share=0.25)
    log_base = math.log(200 / 160 * 40 + 0.25 * 200 + math.e)
    assert node.density == pytest.approx(200 / 5 * math.log(200 / 40 * 5 / 2, log_base))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c&nbsp;&amp;lt; &#233;&#x1F33F;<br>d </p>",
            "a bc &lt; é🌿 d",
        ),
        (
            '<article><p><b>a<p>see <a href="/">this</a><li>c<li>d',
            "a\n\nsee this\n\nc\n\nd",
        ),
        ("<article>a<div>b</div>c<hr>d</article>", "a\n\nb\n\nc\n\nd"),
        ("1 < 2 and no markup", "1 < 2 and no markup"),
        ("</div></p><![if old]><p>kept<![endif]>", "kept"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{LINKS}</nav><footer>only furniture</footer>", ""),
        (
            "<P title='a>b' CLASS=x>a<svg/>b<SCRIPT>1</p></script >c<!--><p CLASS = 'ad'>d",
            "abc",
        ),
        ("<p>a &#" + "9" * 5000 + "; &#xD800;", "a \ufffd \ufffd"),
        ("<p>a" + "<a " * 200_000, "a"),
    ],
    ids="inline unclosed runs plain stray deep none syntax no-character endless-tag".split(),
)
def test_decodes_entities_and_splits_text_into_blocks(page, text):
    assert main_text(page) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <a </a> <li> <td> <h1> <nav> <script> <!-- <![ < > &# & ab".split()


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", "<a href=y>"]), max_size=30).map(
        "".join
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(page):
    text = main_text(page)
    assert all(
        block and block == " ".join(block.split())
        for block in text.split("\n\n")
        if text
    )


def test_handles_edge_case_rows_and_preserves_columns(spark):
    input_rows = [
        (None, None, None),
        (1, "u", ""),
        *[(2, "u", "<p>🌿")] * 2,
        (3, "u", LONG_TEXT),
    ]
    pages = spark.createDataFrame(input_rows, "page_id long, url string, html string")
    pages = with_conflicting_columns(pages).selectExpr(
        "*", "1 AS text", "'x' AS n_chars"
    )
    extracted_df = with_main_text(pages)
    normalized = LONG_TEXT.replace("\n", " ")
    assert extracted_df.columns == pages.columns
    expected = [
        (None, "", 0),
        (1, "", 0),
        *[(2, "🌿", 1)] * 2,
        (3, normalized, len(normalized)),
    ]
    assert_records_equal(rows(extracted_df, "page_id", "text", "n_chars"), expected)
    assert with_main_text(pages.limit(0)).isEmpty()


def test_query_extracts_article_from_each_page(spark, medium_dir):
    expected = []
    for page_id, url, page in read_table(spark, medium_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page_id, url, text, len(text)))
    assert_records_equal(rows(page_texts(spark, medium_dir)), expected)

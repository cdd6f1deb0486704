"""Tests for main-text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadfunnel.llm.html_text import extract_main_text, extract_page_text
from leadfunnel.llm.tables import read_corpus_table
from tests.comparison import bag, collect_tuples


def paragraph(topic: str) -> str:
    return " ".join(
        [
            f"The {topic} is one of the things that people in the valley talk about when they meet."
        ]
        * 3
    )


FIRST, SECOND, COMMENT, NOTICE = map(
    paragraph, ["river", "bridge", "opinion", "policy"]
)
TABLE_ROW_TEXT = "alpha | beta | gamma | delta | epsilon | zeta | eta | theta | iota | kappa | lambda"
ARTICLE_HTML = f"<h1>Title</h1><p>Short lead.<p>{FIRST}<h2>Part two</h2><p>{TABLE_ROW_TEXT}<p>{SECOND}<ul><li>One<li>Two</ul>"
ARTICLE_TEXT = "\n".join(
    ["Title", "Short lead.", FIRST, "Part two", TABLE_ROW_TEXT, SECOND, "One", "Two"]
)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/news?a>b">All the news</a></li></ul>'

LAYOUTS = {
    "semantic tags": f"""<header><p>Site name</p><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}
        <aside><p>{NOTICE}</aside><footer>Posted today</footer><article><p>{COMMENT}</article></article>
        <section><article><p>{COMMENT}<p>{COMMENT}</article></section></main><footer><p>{NOTICE}</footer>""",
    "class names": f"""<body class="with-sidebar"><div id=cookieNotice>{NOTICE}</div><div class='top-menu'>{NAV_LINKS_HTML}</div>
        <div class="entry-content tag-social">{ARTICLE_HTML}<div class="ad_slot2">{NOTICE}</div></div>
        <div class="comments"><p>{COMMENT}</div><div><p>{NOTICE}</div>""",
    "no hints": f"""<div><div>Site name</div>{NAV_LINKS_HTML}</div><div class="x7ad3">{ARTICLE_HTML}</div><div>Share this</div>
        <div>{NAV_LINKS_HTML}</div><div><p>We and our partners would like to store a file on the device that you are using.</div>
        <h3>3 Comments</h3><div><p>{COMMENT}</div><div>&copy; The site</div>""",
    "prose all around": f"""<div><p>{NOTICE}</div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>
        <div><div><b>A reader</b><p>{COMMENT}</div><div><b>Another</b><p>{COMMENT}</div></div>""",
    "nested names": f'<main><div id="content"><div class="post">{ARTICLE_HTML}</div><div>Posted today</div></div></main>',
    "a table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Weather: sunny<tr><td>&copy; The site</table>",
    "one form around all": f"<form>{NAV_LINKS_HTML}<article>{ARTICLE_HTML}<form><p>{NOTICE}<input></form></article></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_from_every_layout(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize(
    ("section", "kept"),
    [
        (
            f"<h2>3. Comments</h2><p>{COMMENT}<h3>A reader</h3><p>{COMMENT}<h2>4. Loops</h2>",
            ["4. Loops"],
        ),
        (
            f"<h3>Comments</h3><aside><h2>Advert</h2></aside><p>{COMMENT}<h2>Loops</h2>",
            ["Loops"],
        ),
        (
            f"<div><h2>Comments</h2></div><p>{COMMENT}<h2>Leave a reply</h2><p>{NOTICE}<h2>Loops</h2>",
            ["Loops"],
        ),
        (f"<div><h2>Comments</h2><div><p>{COMMENT}</div><p>{COMMENT}</div>", []),
        (f'<div><h2>Comments</h2><p class="comment">{COMMENT}</div>', []),
        (
            f"<section><header><h2>Comments</h2></header><p class=comment>{COMMENT}</section>",
            [],
        ),
        ("<section><h2>Comments</h2></section>", []),
    ],
    ids=range(7),
)
def test_extraction_resumes_after_comments_section(wrapper, section, kept):
    page = f"<{wrapper}><h1>Title</h1><p>{FIRST}{section}<p>{SECOND}</{wrapper}>"
    assert extract_page_text(page).split("\n") == ["Title", FIRST, *kept, SECOND]


def test_short_blocks_inherit_label_from_nearest_classified_neighbours():
    blocks = [
        NAV_LINKS_HTML,
        "Between links",
        NAV_LINKS_HTML,
        FIRST,
        "Between prose",
        "Also",
        SECOND,
        NAV_LINKS_HTML,
        "After links",
    ]
    page = "".join(f"<div><div>{block}</div></div>" for block in blocks)
    assert extract_page_text(page).split("\n") == [
        FIRST,
        "Between prose",
        "Also",
        SECOND,
    ]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a \n\t b&nbsp;&amp;lt; &#x1F600;&eacute;</p><p>&nbsp;</p>",
            "a b &lt; 😀é",
        ),
        ("<p>un<b>bro</b>ken <a href=x>link</a>, 1 < 2</p>", "unbroken link, 1 < 2"),
        ("<p>one<br>line<br> <br/>next<HR>last", "one line\nnext\nlast"),
        (
            'a<script>x = "</p><p>b"</script><style>p{}</style><!-- <p>c --><svg><text>d</text></svg>',
            "a",
        ),
        (
            '<p hidden>a<p style="display: none">b<p title="hidden">c<button>d</button>',
            "c",
        ),
        (
            "<header><h1><a href=/>Title</a></h1><p>By someone</p></header></div></b>Body",
            "Title\nBody",
        ),
        ("<p>cut off <a href=", "cut off"),
        (f"<p>a&#{'9' * 5000};", "a\ufffd"),
    ],
    ids=range(8),
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_page_text(f"<article>{markup}") == text


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "article",
                "div",
                "h1",
                "a ",
                "=",
                '"',
                "&",
                "\n",
                FIRST,
            ]
        )
    )
)
def test_arbitrary_markup_yields_non_empty_whitespace_normalized_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_edge_cases_and_very_long_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<div>" * 100_000 + FIRST, FIRST),
        ('<a b="<' * 100_000, ""),
        ("<!--" * 10**5, ""),
    ]
    cases += [(f"<p>{FIRST}" * 10_000, "\n".join([FIRST] * 10_000))] * 2
    pages_df = spark.createDataFrame(
        [(None, None, page) for page, _ in cases],
        "page_id long, url string, html string",
    )
    pages_df = pages_df.withColumns({"text": F.lit(1), "n_chars": F.lit("extra")})
    assert bag(extract_main_text(pages_df)) == Counter(
        (None, None, text, len(text)) for _, text in cases
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages_df = read_corpus_table(spark, str(sample_dir), "pages")
    expected = {
        page.page_id: extract_article_text(page.html) for page in pages_df.collect()
    }
    assert (
        dict(collect_tuples(extract_main_text(pages_df).select("page_id", "text")))
        == expected
    )

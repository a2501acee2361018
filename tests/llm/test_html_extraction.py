"""Test main text extraction on synthetic HTML pages and the sample dataset."""

import html
import re

import pytest

from classpulse.llm import queries
from classpulse.llm.html_extraction import extract_main_text, extract_page_text

LONG_PARAGRAPH = " ".join(
    ["This is one of the sentences that make up a paragraph of running text."] * 4
)
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"{NAV_LINKS_HTML}<p>{LONG_PARAGRAPH}<p>Short.<p>{LONG_PARAGRAPH}{NAV_LINKS_HTML}<p>Lonely.{NAV_LINKS_HTML}",
            f"{LONG_PARAGRAPH} Short. {LONG_PARAGRAPH}",
        ),
        (
            f"{NAV_LINKS_HTML}<h2>Title</h2><p>{LONG_PARAGRAPH}</p><h2>More</h2>{NAV_LINKS_HTML}",
            f"Title {LONG_PARAGRAPH}",
        ),
        (
            f"<p>{LONG_PARAGRAPH}</p><p>{'cheap shoes discount ' * 9}</p>",
            LONG_PARAGRAPH,
        ),
        (
            f"<p>{LONG_PARAGRAPH}</p><div id=comments><p>{LONG_PARAGRAPH}</div><aside>{LONG_PARAGRAPH}</aside>",
            LONG_PARAGRAPH,
        ),
        (
            f"<div class='cookie-notice'>{LONG_PARAGRAPH}</div><form>{LONG_PARAGRAPH}</form><p>{LONG_PARAGRAPH}",
            LONG_PARAGRAPH,
        ),
        (
            "<header>Site</header><article><header><h1>A</h1></header><p>B</article>C",
            "A B",
        ),
        (
            f"<article><p>A<div class=ad>Buy</div><p>B<h3>Related</h3>{NAV_LINKS_HTML}</article>",
            "A B",
        ),
        (
            "<main>a<b>b</b><br>c &amp;amp; &#233;&nbsp;\n d <a href=x>e</a>",
            "ab c &amp; é d e",
        ),
        (
            "<main><script>'</p>'</script><!-- <p>x --><p hidden>x</p>1 < 2<i title='>'>!",
            "1 < 2!",
        ),
        ("<article><p>Cut off <a href='", "Cut off"),
        (f"<article></div><![if x]>&#{'9' * 5000};", "\ufffd"),
        (NAV_LINKS_HTML, ""),
        (
            f"<p>Hi.<div><p>First.<p>{LONG_PARAGRAPH}<p>Last.</div><p>Bye.{NAV_LINKS_HTML}",
            f"First. {LONG_PARAGRAPH} Last.",
        ),
        (
            f"<form>{NAV_LINKS_HTML}<article><p>A<form>Search</form></article></form>",
            "A",
        ),
    ],
    ids=range(14),
)
def test_extraction_rules(page, expected):
    assert extract_page_text(page) == expected


@pytest.mark.parametrize(
    "wrapper",
    ["<div class=sidebar-left>", "<div id=content-sidebar-wrap>", "<form id=page>"],
)
@pytest.mark.parametrize("body", ["<article>{}</article>", "<div>{}</div>"])
def test_preserves_article_inside_boilerplate_like_wrapper(wrapper, body):
    boilerplate = (
        f"<div class=sidebar><p>{LONG_PARAGRAPH}</div><form><p>{LONG_PARAGRAPH}</form>"
    )
    page = (
        wrapper
        + NAV_LINKS_HTML
        + body.format(f"<h1>Title</h1><p>{LONG_PARAGRAPH}</p>")
        + boilerplate
    )
    assert extract_page_text(page) == f"Title {LONG_PARAGRAPH}"


def test_boilerplate_is_not_treated_as_content_wrapper():
    sidebar = (
        f"<div class=sidebar><article><h1>More</h1><p>{LONG_PARAGRAPH}</article></div>"
    )
    assert extract_page_text(f"<article><h1>Brief</h1></article>{sidebar}") == "Brief"
    assert extract_page_text(f"<p>{LONG_PARAGRAPH}</p>{sidebar}") == LONG_PARAGRAPH
    assert (
        extract_page_text(
            f"{NAV_LINKS_HTML}<div class=sidebar><p>{LONG_PARAGRAPH}</div>"
        )
        == ""
    )
    assert (
        extract_page_text(
            f"<div id=comments><article><p>{LONG_PARAGRAPH}</article></div>"
        )
        == ""
    )


@pytest.mark.parametrize(
    "heading", ["Comments", "3 Replies", "Reader comments (12)", "Kommentare"]
)
@pytest.mark.parametrize("body", ["<article>{}</article>", "<div>{}</div>"])
def test_removes_comment_sections_identified_only_by_heading(heading, body):
    comments = f"<h2>{heading}</h2><div><h4>Jo</h4><p>{LONG_PARAGRAPH}</div><h2>Leave a reply</h2><p>{LONG_PARAGRAPH}"
    page = (
        NAV_LINKS_HTML
        + body.format(f"<h1>Title</h1><p>{LONG_PARAGRAPH}<p>The end.{comments}")
        + NAV_LINKS_HTML
    )
    assert extract_page_text(page) == f"Title {LONG_PARAGRAPH} The end."


def test_preserves_article_text_after_headings_that_mention_comments():
    section = f"<p>{LONG_PARAGRAPH}<h2>Comments</h2><p>{LONG_PARAGRAPH}<h2>Strings</h2><p>{LONG_PARAGRAPH}"
    assert (
        extract_page_text(section)
        == f"{LONG_PARAGRAPH} Comments {LONG_PARAGRAPH} Strings {LONG_PARAGRAPH}"
    )
    assert extract_page_text(
        f"<h1>Title</h1><h4>3 comments</h4><p>{LONG_PARAGRAPH}"
    ).endswith(LONG_PARAGRAPH)
    assert (
        extract_page_text(
            f"<p>{LONG_PARAGRAPH}<aside><h2>Comments</h2></aside><p>{LONG_PARAGRAPH}"
        )
        == f"{LONG_PARAGRAPH} {LONG_PARAGRAPH}"
    )


def test_detects_cookie_notices_and_ad_labels_without_markup_hints():
    notice = f"We use cookies on this site. {LONG_PARAGRAPH}"
    assert (
        extract_page_text(
            f"<div>{notice}</div>{NAV_LINKS_HTML}<p>{LONG_PARAGRAPH}</p><div>{notice}</div>"
        )
        == LONG_PARAGRAPH
    )
    assert (
        extract_page_text(f"<p>{LONG_PARAGRAPH}<p>{notice}<p>{LONG_PARAGRAPH}")
        == f"{LONG_PARAGRAPH} {notice} {LONG_PARAGRAPH}"
    )
    assert (
        extract_page_text(
            f"<article><p>{LONG_PARAGRAPH}<p>Advertisement<p>Short.</article>"
        )
        == f"{LONG_PARAGRAPH} Short."
    )
    assert (
        extract_page_text("<article><h1>Sponsored</h1><h2>A</h2><p>Sponsored<p>B")
        == "Sponsored A B"
    )


@pytest.mark.parametrize(
    "unit", ["<div>", "<", "<a ", "<!--", "<b></p>", '<p x="', "<script>"]
)
def test_parses_malformed_html_in_linear_time(unit):
    assert (
        extract_page_text(f"<p>{LONG_PARAGRAPH}</p>" + unit * 100_000) == LONG_PARAGRAPH
    )


def test_query_extracts_article_text_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        inner_html = page.split("<article>")[1].split("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    assert set(queries.load_page_texts(spark, sample_dir).collect()) == {
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    }


def test_extract_main_text_handles_edge_cases(spark):
    schema = "page_id long, html string, text int"
    rows = [
        (1, None, 0),
        (1, None, 0),
        (None, "", 0),
        (2, f"<p>{LONG_PARAGRAPH}" * 5000, 0),
    ]
    texts = (
        extract_main_text(spark.createDataFrame(rows, schema)).drop("html").collect()
    )
    assert texts == [
        (1, ""),
        (1, ""),
        (None, ""),
        (2, " ".join([LONG_PARAGRAPH] * 5000)),
    ]
    assert extract_main_text(spark.createDataFrame([], schema)).count() == 0

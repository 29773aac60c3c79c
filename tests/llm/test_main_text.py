import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import read_parquet_rows, table, with_extra_columns
from tests.support.tables import assert_same_rows, collect_tuples
from tillhouse.llm import queries
from tillhouse.llm.main_text import extract_main_text, extract_page_text

# All pages and reader comments in this module are synthetic.
SHORT_PROSE = "The river was high in the spring, and it took a week for all of the boats to come in."
LONG_PROSE = " ".join([SHORT_PROSE] * 3)
KEYWORDS = "bikes helmets saddles pedals chains brakes tyres lights locks pumps " * 4
MENU_HTML = "<div><a href=/>Home</a> | <a href=/news>News</a></div>"
PAGES_SCHEMA = "page_id long, url string, html string"

NON_SEMANTIC_HTML_CASES = {
    "links go and prose stays": (
        f"{MENU_HTML}<p>{LONG_PROSE}</p>{MENU_HTML}",
        LONG_PROSE,
    ),
    "long text without stop words goes": (f"<p>{LONG_PROSE}<p>{KEYWORDS}", LONG_PROSE),
    "prose that is mostly a link goes": (
        f"<p>{LONG_PROSE}<p><a href=x>{LONG_PROSE}</a>",
        LONG_PROSE,
    ),
    "short between good stays": (
        f"<p>{LONG_PROSE}<p>Yes.<p>No.<p>{LONG_PROSE}",
        f"{LONG_PROSE} Yes. No. {LONG_PROSE}",
    ),
    "short between bad goes": (
        f"{MENU_HTML}<p>Welcome!</p>{MENU_HTML}<p>{LONG_PROSE}",
        LONG_PROSE,
    ),
    "likely between bad goes": (
        f"<div>{SHORT_PROSE}</div>{MENU_HTML}<p>{LONG_PROSE}",
        LONG_PROSE,
    ),
    "a heading follows what comes after it": (
        f"{MENU_HTML}<h2>Flood</h2><p>{LONG_PROSE}</p><h2>More</h2>{MENU_HTML}",
        f"Flood {LONG_PROSE}",
    ),
    "short follows the neighbour in its own container": (
        f"<div><p>{LONG_PROSE}<p>The end.</div><div><p>Call us</p>{MENU_HTML}</div>",
        f"{LONG_PROSE} The end.",
    ),
    "at a tie only likely stays": (
        f"{MENU_HTML}<div>Menu</div><div>{LONG_PROSE}</div><div>{SHORT_PROSE}</div>{MENU_HTML}",
        f"{LONG_PROSE} {SHORT_PROSE}",
    ),
    "the best block of a brief page stays": (
        f"{MENU_HTML}<p>{SHORT_PROSE}</p>{MENU_HTML}",
        SHORT_PROSE,
    ),
    "a page of furniture has no text": (
        f"{MENU_HTML}<footer>{LONG_PROSE}</footer>",
        "",
    ),
}
ARTICLE_CASES = {
    "brief text": ("<h1>Hi</h1><p>Yes.", "Hi Yes."),
    "references": ("a &amp;lt; b&nbsp;&#233;&#x1F600; &am", "a &lt; b é😀 &am"),
    "inline tags": (
        "<p>un<b>bro</i>ken\n\t line<br>next<p>last",
        "unbroken line next last",
    ),
    "scripts": ("a<script>x='</p>'</script><style>p{}</style><!-- <p>c -->b", "ab"),
    "adverts": (
        "<div class=ad>x</div><p>a<i class=ad>y</i><p id=topBanner>z<p>b",
        "a b",
    ),
    "comments": (
        f"<p>a<section id=comments>{LONG_PROSE}</section><article>{LONG_PROSE}</article>",
        "a",
    ),
    "forms": ("<form><label>Name<input></form>a<button>Go</button><p hidden>b", "a"),
    "its header": ("<header><h1><a href=x>Title</a></h1>By us</header><p>a", "Title a"),
    "related links": (f"<p>a<h3>Related</h3>{MENU_HTML}", "a"),
    "describing classes": ("<div class='has-sidebar tag-ads'>a</div>", "a"),
    "code": ("<pre>x <span class=comment># y</span></pre>", "x # y"),
    "tables": ("<table><tr><td class=ad>x<td>a<tr><td>b</table>", "a b"),
    "marked sections": ("a<![nonsense]>b", "ab"),
}


@pytest.mark.parametrize(
    "page, expected", NON_SEMANTIC_HTML_CASES.values(), ids=NON_SEMANTIC_HTML_CASES
)
def test_classifies_blocks_in_non_semantic_html(page, expected):
    assert (
        extract_page_text(f"<html><head><title>Tab</title></head><body>{page}</body>")
        == expected
    )


@pytest.mark.parametrize("content, expected", ARTICLE_CASES.values(), ids=ARTICLE_CASES)
def test_extracts_article_surrounded_by_boilerplate(content, expected):
    boilerplate = f"<nav>{MENU_HTML}</nav><div class=cookie-notice>{LONG_PROSE}</div><aside>{LONG_PROSE}</aside>"
    page = f"{boilerplate}<article>{content}</article>{boilerplate}"
    assert extract_page_text(page) == expected
    assert extract_page_text(f"{page}<p>{LONG_PROSE}") == f"{expected} {LONG_PROSE}"


@pytest.mark.parametrize("tag", ["main", "div"])
@pytest.mark.parametrize("paragraph", [LONG_PROSE, SHORT_PROSE], ids=["long", "brief"])
@pytest.mark.parametrize(
    "start, teaser",
    [("<p>", "Next"), ("<h1>", "Next"), ("<p>", LONG_PROSE)],
    ids=["word", "h1", "text"],
)
def test_preserves_main_content_next_to_teaser_article(tag, paragraph, start, teaser):
    main_html = f"<{tag}><h2>Flood</h2>{f'<p>{paragraph}' * 4}<p>The end.</{tag}>"
    teaser_html = f"<article>{start}{teaser}</article>"
    expected_text = " ".join(["Flood", *[paragraph] * 4, "The end."])
    assert (
        extract_page_text(f"{MENU_HTML}{main_html}{teaser_html}{MENU_HTML}")
        == f"{expected_text} {teaser}"
    )
    assert (
        extract_page_text(f"{MENU_HTML}{teaser_html}{main_html}{MENU_HTML}")
        == f"{teaser} {expected_text}"
    )


def test_block_rules_remove_boilerplate_around_article():
    boilerplate = (
        f"<p>Welcome!</p>{MENU_HTML}<p>{SHORT_PROSE}</p>{MENU_HTML}<p>{KEYWORDS}</p>"
    )
    assert (
        extract_page_text(
            f"{boilerplate}<article><p>{LONG_PROSE}</article>{boilerplate}"
        )
        == LONG_PROSE
    )


@pytest.mark.parametrize(
    "ending, expected",
    [
        ('<a href="/cut', "a"),
        ("<!-- <p>b", "a"),
        ("&am", "a &am"),
        ("&#" + "9" * 5000, "a \ufffd"),
    ],
    ids=["in a tag", "in a comment", "in a reference", "in an endless reference"],
)
def test_handles_truncated_html(ending, expected):
    assert extract_page_text(f"<article>a {ending}") == expected


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>[&#;=' pax", "</", "<!", "--", "li", "article", "script"])
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("<article>" + "".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    deeply_nested_html = f"<div><b><p>{LONG_PROSE}" * 3000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", deeply_nested_html),
        *[(4, "u", LONG_PROSE)] * 2,
    ]
    pages_df = extract_main_text(
        with_extra_columns(table(spark, PAGES_SCHEMA, rows), "text", "row")
    )
    assert pages_df.columns == ["page_id", "url", "row", "a.b`c", "text"]
    full_text = " ".join([LONG_PROSE] * 3000)
    assert collect_tuples(pages_df, "page_id", "text") == [
        (1, ""),
        (2, ""),
        (None, full_text),
        *[(4, LONG_PROSE)] * 2,
    ]
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []


def test_extracts_articles_from_sample_pages(spark, medium_data):
    def build_expected_row(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    expected = map(build_expected_row, read_parquet_rows(medium_data, "pages"))
    assert_same_rows(queries.page_main_texts(spark, medium_data), expected)

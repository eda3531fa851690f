"""Test main-text extraction on handwritten pages, malformed markup and the sample pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanscape.llm.html_text import extract_main_text, main_text
from loanscape.llm.queries import page_texts
from loanscape.runtime import create_small_df
from tests.llm.support import (
    SMALL_SCALE,
    plan_of,
    generate_prose,
    collect_records,
    sample,
    with_conflicting_columns,
)
from tests.support import get_sample_tables_dir, tuples

FIRST, SECOND, ASIDE = (generate_prose(seed, 60) for seed in range(3))
NAV_LINKS_HTML = "<ul><li><a href='/a'>Home</a><li><a href=/b/>About us</a></ul>"
KEYWORDS = " ".join(f"keyword{i}" for i in range(40))


def test_removes_boilerplate_regardless_of_position():
    page = f"""<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style>
        <script>var a = "</p><p>code";</script></head><body class="has-sidebar">
        <header><h1>Site name</h1></header><nav>{NAV_LINKS_HTML}</nav>
        <div id="cookieNotice"><p>{ASIDE}</p></div>
        <main><article class="post tag-social"><header><h1>Title</h1><p>By someone</p></header>
          <p>{FIRST}</p><div class="ad">{ASIDE}</div><p>Short.</p><!-- <p>remark</p> -->
          <h2 id="share">More</h2><aside>{ASIDE}</aside><p>{KEYWORDS}</p>
          <p hidden>{ASIDE}</p><form><label>Name</label><button>Send</button></form>
          <h2>See also</h2>{NAV_LINKS_HTML}
          <h3>Responses</h3><section class="comments"><article>{ASIDE}</article></section>
        </article><p>{ASIDE}</p></main><footer>{ASIDE}</footer></body></html>"""
    assert main_text(page).split("\n") == ["Title", FIRST, "Short.", "More", KEYWORDS]


def test_falls_back_to_block_classification_without_markup_hints():
    page = f"""<div>{NAV_LINKS_HTML}<p>Welcome back</p></div><div><p>{KEYWORDS}</p></div>
        <div><h1>Title</h1><div><p>Lead.</p><p>{FIRST}</p><p>Between.</p><p>{SECOND}</p>
        <p>The end.</p></div></div><div><p>All prices net</p>{NAV_LINKS_HTML}</div><div>Imprint</div>"""
    assert main_text(page).split("\n") == [
        "Title",
        "Lead.",
        FIRST,
        "Between.",
        SECOND,
        "The end.",
    ]


@pytest.mark.parametrize(
    ("before", "after", "kept"),
    [
        (FIRST, SECOND, True),
        (NAV_LINKS_HTML, NAV_LINKS_HTML, False),
        (FIRST, NAV_LINKS_HTML, False),
        (KEYWORDS, FIRST, False),
    ],
)
def test_short_block_inherits_label_from_neighbours(before, after, kept):
    page = (
        f"<div>{ASIDE}</div><div>{before}</div><div>Short words</div><div>{after}</div>"
    )
    assert ("Short words" in main_text(page)) == kept


def test_identifies_article_from_attribute_hints_and_title():
    hinted_page = f"<div><p>{ASIDE}</div><div id='story'><p>{FIRST}<p>{KEYWORDS}<div>Short</div></div>"
    assert main_text(hinted_page).split("\n") == [FIRST, KEYWORDS, "Short"]
    nested_page = f"<article><h1>Title</h1><p>Short.<article>{ASIDE}</article></article><article>{FIRST}"
    assert main_text(nested_page) == "Title\nShort."


def test_full_page_wrapper_is_not_boilerplate():
    page = (
        f"<form><div class='content-sidebar-wrap'><h1>Title</h1><p>{FIRST}</div></form>"
    )
    assert main_text(page) == f"Title\n{FIRST}"


RUSSIAN_TEXT = (
    "Это было в начале лета, и он не знал, что делать с домом у реки. " * 4 + "Конец."
)
FINNISH_TEXT = (
    "Kesän alussa talo seisoi tyhjänä, eikä kukaan käynyt siellä. " * 4 + "Loppu."
)
LAYOUTS = {
    "topic names": (
        f"<article><h1>T</h1><section id='social-policy'><p>{FIRST}</section>"
        f"<section id='market-share'><h2>Shares</h2><p>Small.</section></article>",
        ["T", FIRST, "Shares", "Small."],
    ),
    "state name": (
        f"<h1>T</h1><article class='post comments-open'><p>{FIRST}</article><div>{ASIDE}</div>",
        ["T", FIRST],
    ),
    "linked text": (
        f"<article><h2><a href=/x>Part</a></h2><p>See <a href=/y>the full report</a>.<p>{FIRST}",
        ["Part", "See the full report.", FIRST],
    ),
    "one form": (
        f"<form><div>{NAV_LINKS_HTML}</div><h2>T</h2><p>{FIRST}</form>",
        ["T", FIRST],
    ),
    "form beside": (
        f"<p>{FIRST}</p><form><p>{ASIDE}</form><div id=cookie-law>{ASIDE}",
        [FIRST],
    ),
    "Russian": (
        f"{NAV_LINKS_HTML}<div>{RUSSIAN_TEXT}</div><div>{RUSSIAN_TEXT}</div><div>Imprint",
        [RUSSIAN_TEXT] * 2,
    ),
    "unlisted language": (
        f"<div><p>{FINNISH_TEXT}<p>{FINNISH_TEXT}</div><div>Imprint",
        [FINNISH_TEXT] * 2,
    ),
    "adverts": (
        f"<article><p>{FIRST}<span class='advert'>Buy</span></p><ins class='ad'>Buy</ins>"
        f"<div class=ad data-url=/x/>Buy</div><div class='partner-ad-300'>Buy</div><p>{SECOND}",
        [FIRST, SECOND],
    ),
    "only a notice": (f"{NAV_LINKS_HTML}<div>We use cookies.</div>", []),
    "short neighbour": (f"<article><p>{FIRST}</article><div>{ASIDE}</div>", [FIRST]),
    "long neighbour": (
        f"<article><p>{FIRST}</article><div>{ASIDE * 40}</div>",
        [FIRST],
    ),
    "teaser": (
        f"<div><h1>T</h1><p>{FIRST}</div>{NAV_LINKS_HTML}<article>Read on</article>",
        ["T", FIRST],
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_common_layouts_keep_content_and_drop_boilerplate(layout):
    page, expected = LAYOUTS[layout]
    assert main_text(page).splitlines() == expected


@given(
    st.lists(
        st.sampled_from(
            [FIRST, SECOND, NAV_LINKS_HTML, KEYWORDS, "Short words", "Two of them."]
        )
    )
)
def test_plain_pages_match_two_pass_classification(texts):
    texts = [NAV_LINKS_HTML, ASIDE, *texts]
    labels = [
        {FIRST: 1, SECOND: 1, ASIDE: 1, NAV_LINKS_HTML: 0, KEYWORDS: 0}.get(text)
        for text in texts
    ]

    def get_nearest_label(candidates: list[int | None]) -> int:
        return next((label for label in candidates if label is not None), 0)

    expected = [
        text
        for n, text in enumerate(texts)
        if get_nearest_label(labels[n::-1]) and get_nearest_label(labels[n:])
    ]
    assert (
        main_text("".join(f"<div>{text}</div>" for text in texts)).splitlines()
        == expected
    )


@pytest.mark.parametrize(
    ("inner", "text"),
    [
        ("<p> a\n\t b&nbsp;&amp;&#x41;&eacute;&lt;p&gt; </p>", "a b &Aé<p>"),
        ("<p>un<b>brok</b>en<br>line<br> <br>next", "unbroken line\nnext"),
        ("<P><B>open<p>tags</i></div>", "open\ntags"),
        ('<p title="a > b">1 < 2', "1 < 2"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
        ("<p>a<![odd]>b<svg/>c<span style='display: none'>d</span>", "abc"),
        ("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "�A"),
    ],
    ids=[
        "references",
        "breaks",
        "unclosed",
        "brackets",
        "table",
        "invisible",
        "overlong",
    ],
)
def test_parses_markup_like_a_browser(inner, text):
    assert main_text(f"<article>{inner}</article>") == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/ =\"'&x", "<p>", "</p>", "<div", "<a href", "<li>", "<!--"]
        )
    )
)
def test_malformed_markup_produces_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_edge_case_rows_and_conflicting_columns(spark):
    long_page = "<article>" + f"<div><b>{FIRST}" * 5000 + "<a " * 50_000
    rows = [
        (1, None),
        (2, ""),
        (None, FIRST),
        (3, long_page),
        (2, ""),
        (4, f"<nav>{FIRST}</nav>"),
    ]
    pages = with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, html string"), "text", "block"
    )
    actual = extract_main_text(pages).select("page_id", "text", "block")
    expected_texts = ["", "", FIRST, "\n".join([FIRST] * 5000), "", ""]
    assert tuples(actual) == [
        (row[0], text, "extra") for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_extracts_sample_articles_without_a_shuffle(spark):
    def extract_article(page: str) -> str:
        inner = page.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner)
        )
        return "\n".join(filter(None, blocks))

    actual = page_texts(spark, get_sample_tables_dir(SMALL_SCALE))
    expected = {
        page["page_id"]: extract_article(page["html"]) for page in sample("pages")
    }
    assert {
        row["page_id"]: (row["text"], row["n_chars"]) for row in collect_records(actual)
    } == {page_id: (text, len(text)) for page_id, text in expected.items()}
    assert "Exchange" not in plan_of(actual)

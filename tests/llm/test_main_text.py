"""Tests for main text extraction across page layouts. All pages and user comments are synthetic."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradeledger.llm.main_text import extract_main_text, main_text
from tests.building import values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_pages_df,
    random_text,
)

BLOCKS = [
    "A headline",
    random_text(Random(1), 40),
    "Short.",
    random_text(Random(2), 50),
    "The end.",
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
MENU = "<ul>" + "<li><a href='/a?x>1'>Section</a>" * 6 + "</ul>"
NOTE = "We use cookies to make this site work."
LONG_COMMENT = f"<p>{random_text(Random(3), 200)}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE}<footer>Tags</footer></article>"
    f"<section id=comments><article>{LONG_COMMENT}</article></section></main><aside>{NOTE}</aside>",
    "named": f"<body class='has-sidebar'><div class='cookieBar'>{NOTE}</div><div class='wrap with-sidebar'>{ARTICLE}"
    f"<div class='ad_slot'>Buy</div></div><div CLASS='comment-list'>{LONG_COMMENT}</div>",
    "unnamed": f"<div>{MENU}</div><div>{NOTE}</div><div>{ARTICLE}</div><div><b>Reader</b><p>Nice text!</p></div>"
    "<div>Copyright somebody</div>",
    "table": f"<table><tr><td>{MENU}{NOTE}<td>{ARTICLE}</td></tr><tr><td>Imprint</td></tr></table>",
    "line breaks": f"<div>{NOTE}</div><div>{'<br>'.join(BLOCKS)}</div><form><label>Name</label><input></form>",
    "a div per block": f"<div>{NOTE}</div><div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>",
    "interrupted": "<article>"
    + ARTICLE.replace("<p>The end", f"{MENU}<div hidden>x</div><p>The end")
    + "</article>",
    "own header": "<article>"
    + ARTICLE.replace("<h1>", "<header><h1>").replace("</h1>", "</h1>Today</header>"),
    "teasers": f"<article>{ARTICLE}</article><article><h2>Next</h2><p>{NOTE}</p></article>",
    "unclosed": f"<p class=advert>{NOTE}"
    + ARTICLE.replace("</p>", "").replace("<p>", "<P><b>")
    + "<script>cut off",
    "form around the page": f"<form id=page><nav>{MENU}</nav><div>{ARTICLE}</div><footer>{NOTE}</footer></form>",
    "layout class": f"<div class='sidebar-left'><div>{ARTICLE}</div><div class=sidebar><p>{NOTE * 5}</p></div></div>",
    "nested wrappers": f"<form><div class='widget blog'><article>{ARTICLE}</article></div><div class=widget>{NOTE}",
    "unnamed discussion": f"<div>{ARTICLE}</div><div><h3>2 Comments</h3><div>{LONG_COMMENT}</div>{LONG_COMMENT}</div>",
    "titled discussion": f"<div>{ARTICLE}</div><div><h2>One thought on “A headline”</h2>{LONG_COMMENT}</div>",
    "signed comments": f"<div>{ARTICLE}</div>"
    + f"<div><b>Some Reader</b> says:{LONG_COMMENT}</div>" * 2,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>a='</p>x'</script></head>"
    assert main_text(head + "<!-- <p> -->" + LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "page",
    [
        f"<form><h1>Sign in</h1><p>{NOTE}</p><label>Name</label></form>",
        f"<header><h1>Site</h1><p>{NOTE}</p><nav>{MENU}</nav></header>",
        f"<div class=sidebar><article><h2>Teaser</h2><p>{NOTE}</p></article></div>",
    ],
)
def test_boilerplate_only_page_returns_empty_text(page):
    assert main_text(page) == ""


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_article_section_titled_comments(tag):
    page = (
        f"<{tag}>{ARTICLE}<h2>Comments</h2><p>They start with a hash sign.</p></{tag}>"
    )
    assert main_text(page).split("\n") == [
        *BLOCKS,
        "Comments",
        "They start with a hash sign.",
    ]


def test_keeps_article_quote_that_resembles_user_comment():
    page = f"<div>{ARTICLE}<div><p>The mayor says:</p><p>{BLOCKS[3]}</p></div></div>"
    assert main_text(page).split("\n") == [*BLOCKS, "The mayor says:", BLOCKS[3]]


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = "<p> a&amp;lt;b \n\t&lt;i&gt;&nbsp;caf&#xE9; 1 < 2 in<i>line</i> </p><p> </p><p>next</p>"
    assert main_text(page) == "a&lt;b <i> café 1 < 2 inline\nnext"


def test_keeps_tied_top_containers_and_drops_low_scoring_one():
    page = "".join(
        f"<div><p>{text}</p><p>{text}</p></div>"
        for text in ("first box", "low", "third box")
    )
    assert main_text(page) == "first box\nfirst box\nthird box\nthird box"


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <div> </div> <p> <a> <h1> </h1> <article> <main> <td> <!-- = ' &# x".split()
        )
    )
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = main_text(" ".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<form>", "<a href='", "<!--", "<script>", "</b>", "&#1", "9"]
)
def test_parses_pathological_repetition_in_linear_time(piece):
    assert main_text("<p>kept</p>&#" + piece * 50_000).startswith("kept")


def test_handles_edge_case_rows(spark):
    pages = [None, "", "<nav>menu</nav>", "twice", "twice", "<p>word</p>" * 100_000]
    extracted_df = extract_main_text(
        with_conflicting_columns(
            make_pages_df([(None, None, html) for html in pages]), "text"
        )
    )
    assert values(extracted_df, "text") == [
        "",
        "",
        "",
        "twice",
        "twice",
        "\n".join(["word"] * 100_000),
    ]
    assert_conflicting_columns_preserved(extracted_df)

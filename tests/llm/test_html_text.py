"""All HTML pages in these tests are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.html_text import (
    extract_article,
    find_dense_cluster,
    extract_main_text,
    gaussian_smooth,
)
from tests.frames import create_df, collect_sorted_rows
from tests.llm.texts import make_random_text, with_conflicting_columns

BLOCKS = [
    "A title",
    make_random_text(1, 70),
    "Yes.",
    make_random_text(2, 40),
    make_random_text(3, 55),
    "The end.",
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>\n" for block in BLOCKS[1:]
)
MENU_HTML = "<ul>" + "<li><a href='/'>Section</a></li>" * 7 + "</ul>"
ASIDE_TEXT = make_random_text(4, 9)
MARKUP_FRAGMENTS = '< > </ <! <![ ]]> <p> </p> <div> <head> <a/> &# & ; x " ='.split()
COMMENTS_HTML = (
    f"<div class='comment'><b>reader</b><p>{make_random_text(5, 120)}</p></div>" * 4
)


@pytest.mark.parametrize(
    "body",
    [
        f"<nav>{MENU_HTML}</nav><div class=ad>{ASIDE_TEXT}</div><article>{ARTICLE_HTML}</article><footer>{ASIDE_TEXT}",
        f"<div>{MENU_HTML}</div><div>{ASIDE_TEXT}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}<i>{ASIDE_TEXT}</i></div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{ASIDE_TEXT}{MENU_HTML}</table>",
        f"<div class=has-sidebar><div>{ARTICLE_HTML}</div><div id=sideBar>{make_random_text(6, 300)}</div></div>",
        f"<main><article>{ARTICLE_HTML}<section id=comments>{COMMENTS_HTML}</section></article></main>",
        f"<div id=post>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div><div class=cookie-notice>{ASIDE_TEXT}</div>",
        f"<form><header>{ASIDE_TEXT}</header><main>{ARTICLE_HTML}</main><button>Send</button></form>",
        f"<article>{ARTICLE_HTML}<aside>{ASIDE_TEXT}</aside><form>{ASIDE_TEXT}</form>{MENU_HTML}<p hidden>{ASIDE_TEXT}",
        f"<main><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML.replace('comment', 'x1')}</div></main>",
        f"<article>{ARTICLE_HTML}<section><article><p>{make_random_text(5, 90)}</article></section></article>",
        f"<div class=k>{ARTICLE_HTML.replace('</h1>', '</h1><div>')}</div></div><div>{make_random_text(6, 70)}",
        f"{MENU_HTML}{ARTICLE_HTML}<script>var a = '<p>{ASIDE_TEXT}</p>';</script><!-- {ASIDE_TEXT} -->",
        f"<div>{MENU_HTML}</div><div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>{MENU_HTML}",
    ],
)
def test_removes_boilerplate_across_layouts(body):
    page = f"<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><body>{body}"
    assert extract_article(page) == " ".join(BLOCKS)


@pytest.mark.parametrize("outer", ["main", "article", "div"])
@pytest.mark.parametrize("inner", ["section", "div", "article"])
@pytest.mark.parametrize("words", [(60, 60, 60), (600, 50, 50)])
def test_extracts_all_sections_of_an_article(outer, inner, words):
    sections = [
        [make_random_text(seed, size), make_random_text(seed + 10, size)]
        for seed, size in enumerate(words)
    ]
    first, second, third = (
        "".join(f"<p>{block}</p>" for block in section) for section in sections
    )
    page = (
        f"{MENU_HTML}<{outer}><{inner}><h1>A title</h1>{first}</{inner}><{inner}>{second}</{inner}>"
        f"<{inner} class=last>{third}</{inner}></{outer}>{MENU_HTML}"
    )
    assert extract_article(page) == " ".join(["A title", *sum(sections, [])])


def test_prefers_dense_text_over_teaser_with_article_tag():
    teaser = "<article><h1>Elsewhere</h1><p>Read on.</p></article>"
    assert extract_article(f"{teaser}{MENU_HTML}<div>{ARTICLE_HTML}</div>") == " ".join(
        BLOCKS
    )


def test_drops_trailing_sparse_blocks_but_keeps_tables():
    table = "<table><tr><td>1<td>2<tr><td>3<td>4</table>"
    badges = "<div>" + "<div><i></i><b>12</b></div>" * 6 + "</div>"
    page = f"{MENU_HTML}<article>{ARTICLE_HTML}{table}{badges}</article>"
    assert extract_article(page) == " ".join([*BLOCKS, "1 2 3 4"])


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b \n &#233;&nbsp;<b>c</b>d<br>e <a href=x>link</a> and &lt;p&gt;<p><b>f<p>g"
    assert extract_article(page) == "a&b é cd e link and <p> f g"


def test_smoothing_includes_short_line_in_dense_cluster():
    ratios = np.array([0, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0, 0.0])
    assert np.flatnonzero(find_dense_cluster(ratios)).tolist() == [4, 5, 7, 8]
    assert np.flatnonzero(
        find_dense_cluster(gaussian_smooth(ratios, 1.0))
    ).tolist() == [4, 5, 6, 7, 8]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    assert "  " not in extract_article("".join(fragments))


def test_handles_edge_case_pages_conflicting_columns_and_empty_input(spark):
    long_text = make_random_text(1, 100_000)
    nested_html = "<div>" * 20_000 + "deep"
    pages = [
        (1, None),
        (2, ""),
        (3, MENU_HTML),
        (4, f"<p>{long_text}"),
        (5, nested_html),
        (None, "x"),
        (None, "x"),
    ]
    df = with_conflicting_columns(
        create_df("page_id bigint, html string", pages), "text"
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
        (5, "deep"),
        (None, "x"),
        (None, "x"),
    ]
    assert collect_sorted_rows(df.select("page_id", extract_main_text())) == expected
    assert df.limit(0).select(extract_main_text()).collect() == []

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import LONG_TEXT, random_text, table, with_conflicting_columns
from wingweather.llm.corpus import read_table
from wingweather.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    main_text,
    page_texts,
    gaussian_smooth,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# All pages are synthetic, including the reader comments.
BLOCKS = [
    "A title",
    random_text(1, 70),
    "Short.",
    "A subheading",
    random_text(2, 90),
    random_text(3, 40),
    "The end.",
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p><p>{}</p>".format(
    *BLOCKS
)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENT = f'<div><div><b>Reader</b> <a href="#">today</a></div><p>{random_text(4, 25)}</p></div>'
NOTE = random_text(5, 20)

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE}</article>"
    f'<section id="comments"><article><p>{random_text(6, 900)}</p></article></section></main>'
    f"<aside><p>{random_text(7, 300)}</p></aside><footer>{NOTE}</footer>",
    "named boxes": f'<div class="cookieNotice"><p>{NOTE}</p></div><div id="nav">{MENU}</div>'
    f'<div class="post has-comments">{ARTICLE}<div class="share-bar">Share this</div></div>'
    f'<div class="comment-list">{COMMENT * 30}</div>',
    "unnamed boxes": f'<div class="a">{MENU}</div><div class="b">{NOTE}</div>'
    f'<div class="c">{ARTICLE}</div><div class="d">{COMMENT * 4}</div><div class="e">{NOTE}</div>',
    "boxes without classes": f"<div>{MENU}</div><div><p>{NOTE}</p></div><div>{ARTICLE}</div>"
    f"<div>{COMMENT * 4}</div><div><h3>More</h3>{MENU}</div><div><p>{NOTE}</p></div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<td>{NOTE}<tr><td>Imprint</table>",
    "flat": f"{MENU}<div>Advert</div>{ARTICLE}<div>Imprint</div>",
    "wrapped in a form": f"<form><nav>{MENU}</nav><div>{ARTICLE}</div></form>",
    "a box per paragraph": f"{MENU}<div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>",
    "line breaks": f"<div>{MENU}</div><div class='t'>{'<br><br>'.join(BLOCKS)}</div><div>Bye</div>",
    "unnamed boxes in main": f"<main><div>{ARTICLE}</div><section><h3>4 replies</h3>{COMMENT * 4}"
    f"</section><div><h3>About</h3><p>{NOTE}</p></div></main>",
    "sections": f"<div>{ARTICLE.replace('<h2>', '<section><h2>')}</section>"
    f"<section><h3>4 replies</h3>{COMMENT * 4}</section></div>",
    "split in two boxes": f"{MENU}<div><div>{ARTICLE.replace('<h2>', '</div><div><h2>')}</div>"
    f"{COMMENT}</div>",
    "boxed": f"<div>{ARTICLE.replace('<p>', '<div><p>').replace('</p>', '</div>')}</div>",
    "replies as articles": f"<article>{ARTICLE}<article>{COMMENT}</article></article>",
    "interrupted": "<article><header>"
    + ARTICLE.replace("</h1>", "</h1></header>").replace(
        "<h2>",
        f'<div class="ad">{NOTE}</div><script>a("<p>")</script><form><label>Mail</label></form>'
        f'{MENU}<p style="display: none">{NOTE}</p><!-- <p>note</p> --><h2>',
    )
    + "</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = (
        f"<html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    )
    assert main_text(page).split("\n") == BLOCKS
    assert (
        main_text(page.replace("><", ">\n  <").replace("</p>", "")).split("\n")
        == BLOCKS
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = '<p>Fish &amp;\n\t chips&#33; <b>un</b>split <a href="x">&lt;link&gt;</a></p><p>&eacute;'
    assert main_text(page) == "Fish & chips! unsplit <link>\né"
    assert main_text('<p>cut off <a href="http') == "cut off"


def test_gaussian_smoothing_and_cluster_threshold():
    assert gaussian_smooth(np.full(4, 3.0), 2.0) == pytest.approx([3, 3, 3, 3])
    assert gaussian_smooth(np.eye(13)[6], 1.0)[5:8] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert cluster_threshold(np.array([0, 90, 1, 2, 900, 0, 70, 1])) == 70


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <td> <li> <h1> <article> </article> <nav> </nav> <main> <br> "
            "<a/href> </a> <svg/> <button> <![x <!-- < &#x110000; <div/class=ad> word long-words".split()
        )
    )
)
def test_tolerates_malformed_html(fragments):
    lines = main_text("".join(fragments)).splitlines()
    assert all(line and line == line.strip() for line in lines)


def test_sample_page_text_matches_article_element(spark, data_dir):
    pages_df = read_table(spark, data_dir, "pages")
    for row in page_texts(spark, data_dir).join(pages_df, "page_id").collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (re.sub("<.*?>", "", block) for block in re.split("<p>|<br>", article))
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert row.text == "\n".join(filter(None, lines))


def test_handles_edge_cases_and_empty_input(spark):
    pages = [
        None,
        "",
        MENU,
        "😀",
        "😀",
        f"<p>{LONG_TEXT}</p>",
        "<div>" * 20_000 + "deep",
    ]
    pages_df = with_conflicting_columns(
        table(spark, [(None, None, page) for page in pages], PAGES_SCHEMA)
    )
    expected = ["", "", "", "😀", "😀", LONG_TEXT, "deep"]
    assert extract_main_text(pages_df).collect() == [
        (None, None, text, len(text)) for text in expected
    ]
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []

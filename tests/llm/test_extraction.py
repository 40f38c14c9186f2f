"""Tests for main-text extraction on synthetic HTML pages."""

import numpy as np
import pytest

from cohortstats.llm.extraction import (
    Split,
    extract_main_text,
    fit_block_tree,
    fit_decision_tree,
    labelled_blocks,
)
from cohortstats.llm.html_blocks import text_blocks
from tests.llm.corpora import generate_text
from tests.support import values

FIRST, SECOND, ASIDE = (generate_text("fi", 60, seed) for seed in range(3))
MENU_HTML = "<ul>" + "<li><a href='/x'>Menu item</a>" * 4 + "</ul>"


@pytest.fixture(scope="module")
def extract(spark, documents):
    tree = fit_block_tree(labelled_blocks(spark))
    return lambda *pages: values(
        extract_main_text(documents(pages), tree, html="text"), "text"
    )


def test_removes_boilerplate_marked_by_tags_or_classes(extract):
    article = f"<h1>A title</h1><p>{FIRST}<p>No.</p><div class='ad slot'>{ASIDE}</div><p><a href=/>{SECOND}</a></p>"
    page_with_tags = f"""<head><title>Site</title><style>p {{}}</style></head><header><h1>Site</h1></header><nav>{MENU_HTML}</nav>
        <article>{article}<section id=comments><article><p>{ASIDE}</p></article></section></article>
        <aside><p>{ASIDE}</p></aside><form><label>Name</label><textarea><p>x</textarea></form><footer>{ASIDE}"""
    page_with_classes = f"""<form><div class=cookie-notice>{ASIDE}</div><div id=menu>{MENU_HTML}</div><div class="page has-sidebar">
        <div class=post>{article}</div><div class=sidebar><p>{ASIDE}</div></div><div>{ASIDE}</div></form>"""
    assert (
        extract(page_with_tags, page_with_classes)
        == [f"A title\n\n{FIRST}\n\nNo.\n\n{SECOND}"] * 2
    )


def test_uses_word_and_link_features_without_semantic_markup(extract):
    page = f"<div>{MENU_HTML}</div><h1>A title of some words</h1><div>{FIRST}</div><p>{SECOND}</p>{MENU_HTML}<div>© Someone"
    assert extract(page) == [f"A title of some words\n\n{FIRST}\n\n{SECOND}"]


def test_keeps_article_inside_boilerplate_only_if_page_has_no_other_content(extract):
    sidebar_page = f"<div>Hello</div><div class=sidebar-left><article><p>{FIRST}</article><div id=siteFooter>{ASIDE}</div>"
    comments_page = (
        f"<p>{FIRST}</p><p>{SECOND}</p><div id=commentList>"
        + f"<article><p>{ASIDE}</article>" * 20
    )
    assert extract(sidebar_page, comments_page) == [FIRST, f"{FIRST}\n\n{SECOND}"]


def test_handles_empty_and_very_long_pages(extract):
    long_page = "<article>" + "<p>One more." * 20_000
    assert extract(None, "", "<nav>Home</nav>", long_page) == [
        "",
        "",
        "",
        "\n\n".join(["One more."] * 20_000),
    ]


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b> \n c<br>d<p>&lt;p&gt; &eacute;&#x1F600; &amp;amp;",
            ["ab c d", "<p> é😀 &amp;"],
        ),
        (
            '<SCRIPT>var t = "</p><p>no";</Script ><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<p hidden>no</p><div style='display: none'>no</div><svg><text>no</text></svg><svg/>yes",
            ["yes"],
        ),
        ("</div></p><![odd]>one<hr>two<script>never closed", ["one", "two"]),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["� A"]),
        ("a" + "<b " * 100_000, ["a"]),
        ("<!--" * 100_000, []),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
    ],
    ids=range(8),
)
def test_parses_text_blocks_from_edge_case_markup(page, blocks):
    assert [block[0] for block in text_blocks(page)] == blocks


def test_decision_tree_recovers_labelling_rule():
    features = np.random.default_rng(0).integers(10, size=(400, 3)).astype(float)
    tree = fit_decision_tree(
        "abc",
        features,
        (features[:, 2] > 6) & (features[:, 0] < 8),
        depth=5,
        min_leaf=1,
    )
    assert tree == Split("c", 6.5, False, Split("a", 7.5, True, False))
    assert (
        fit_decision_tree("abc", features[:0], np.zeros(0), depth=5, min_leaf=1) is True
    )

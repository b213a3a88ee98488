"""Tests for main-text extraction: inference against brute force, and synthetic page layouts."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tallyfit.llm import queries
from tallyfit.llm.dom import Forest
from tallyfit.llm.main_text import fit_content_model
from tallyfit.llm.rows import read_table
from tallyfit.llm.tree_model import compute_pair_marginals
from tallyfit.sources.tables import create_small_dataframe
from tests.llm.corpus import LONG_TEXT, pages, generate_text
from tests.support import assert_rows_equal, read_rows

MENU = (
    "<ul>" + "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(6)) + "</ul>"
)
CONTENT_BLOCKS = [
    "A title",
    generate_text(1, 70),
    "Short.",
    "Part two",
    "one",
    "two",
    "a link",
    generate_text(2, 90),
]
BODY = (
    "<h1>{}</h1><p>{}<p>{}<h2>{}</h2><ul><li>{}<li>{}</ul><p><a href=x>{}</a></p><div>{}</div>"
).format(*CONTENT_BLOCKS)
COMMENTS_HTML = "".join(
    f"<article><p>{generate_text(n, 120)}</p></article>" for n in range(10, 30)
)

LAYOUTS = [
    f"""<header><h1>Site</h1><nav>{MENU}</nav></header><div id="cookieBar">{generate_text(3, 30)}</div>
    <main><article>{BODY}<div class="ad-slot">{generate_text(4, 40)}</div><form><label>Mail</label></form>
    <footer>Tags</footer></article><section id="comments">{COMMENTS_HTML}</section></main>
    <aside><p>{generate_text(5, 200)}</p></aside><footer>&copy; Site</footer>""",
    f"""<form><div class="page has-sidebar"><div class="menu">{MENU}</div>
    <div class="entry-content">{BODY}</div><div class="sidebar"><p>{generate_text(5, 80)}</p></div>
    <div class="comment-list">{COMMENTS_HTML}</div><div>Imprint</div></div></form>""",
    f"""<div><div>{MENU}</div><div>{BODY}</div><div>&copy; All rights reserved</div></div>""",
    f"""<table><tr><td>{MENU}<td>{BODY}<tr><td><a href=a>Legal</a> | <a href=b>Jobs</a></table>""",
    f"""<nav>{MENU}</nav>{BODY}<p hidden>{generate_text(6, 50)}<footer><p>{generate_text(7, 50)}</footer>""",
    f"""<article><header>{BODY.replace("</h1>", "</h1></header>")}<div role=alert>No</div>""",
    BODY,
    "".join(f"<div>{block}</div>" for block in CONTENT_BLOCKS),
]


@pytest.fixture(scope="module")
def model(spark, tables):
    return fit_content_model(read_table(spark, tables, "pages"))


def _extract_texts(spark, model, html_pages):
    pages_df = pages(spark, [(i, None, page) for i, page in enumerate(html_pages)])
    return [row.text for row in sorted(model.extract(pages_df).collect())]


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    levels = [[0, 5], [1, 4, 6], [2, 3]]
    potentials = np.random.default_rng(0).normal(size=(7, 2, 2))
    expected = np.zeros_like(potentials)
    for states in product((0, 1), repeat=7):
        indices = np.arange(7), np.append(states, 0)[parents], states
        expected[indices] += np.exp(potentials[indices].sum())
    marginals, log_partition = compute_pair_marginals(
        parents, list(map(np.array, levels)), potentials
    )
    assert log_partition == pytest.approx(np.log(expected[0].sum()))
    np.testing.assert_allclose(marginals, expected / expected[0].sum())


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P>a<b>b</b> <i>c<br>d<p>e\n\t f&nbsp;</P>g", ["ab c d", "e f", "g"]),
        (
            "<p title='a>b'>1 < 2 &lt;p&gt; &amp;amp; &#x1F600;",
            ["1 < 2 <p> &amp; \U0001f600"],
        ),
        (
            "<title>t</title><script>'</p><p>'</SCRIPT >a<!-- <p>x -->b<style>p{}",
            ["ab"],
        ),
        ("<?xml?><!DOCTYPE html></div></p>a<hr>b<a href='", ["a", "b"]),
        pytest.param(
            f"a&#{'9' * 5000};b", ["a\N{REPLACEMENT CHARACTER}b"], id="huge reference"
        ),
        ("<pre>x <span class=comment>y</span></pre>", ["x y"]),
    ],
)
def test_splits_malformed_html_into_blocks(markup, blocks):
    assert [text for text in Forest([markup]).texts if text] == blocks


def test_extracts_article_text_from_crawl(spark, large_tables):
    expected = []
    for page in read_rows(large_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = re.split(
            "</?(?:p|h1)>", article.replace("<b>", "").replace("<br>", " ")
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in parts))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.main_texts(spark, large_tables), expected)


def test_generalizes_to_unseen_layouts(spark, model):
    assert _extract_texts(spark, model, LAYOUTS) == ["\n\n".join(CONTENT_BLOCKS)] * len(
        LAYOUTS
    )


def test_supervised_fit_excludes_boilerplate_missed_by_landmarks(spark):
    def make_page(seed):
        paragraphs = [generate_text(seed, 60), generate_text(-seed, 9)]
        table_html = f"<table><tr><td>{generate_text(seed + 99, 20)}<td>{seed}</table>"
        return (
            f"<article><p>{paragraphs[0]}</p>{table_html}<p>{paragraphs[1]}</article>",
            "\n\n".join(paragraphs),
        )

    rows = [
        *map(make_page, range(1, 40)),
        (None, "x"),
        (make_page(1)[0], None),
        (make_page(1)[0], ""),
    ]
    model = fit_content_model(
        create_small_dataframe(spark, rows, "html string, main string"), label="main"
    )
    markup, expected = make_page(500)
    assert _extract_texts(spark, model, [markup]) == [expected]


def test_handles_edge_case_pages(spark, model):
    nested_html = "<div>" * 5000 + f"<article><p>{LONG_TEXT}" + "<p>more" * 5000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}</nav>"),
        (4, "u", nested_html),
    ]
    rows += [(None, "u", "Just text.")] * 2
    texts = ["", "", "", LONG_TEXT + "\n\nmore" * 5000, "Just text.", "Just text."]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert_rows_equal(model.extract(pages(spark, rows)), expected)


def test_empty_training_set_falls_back_to_prior(spark):
    model = fit_content_model(pages(spark, []))
    assert model.extract(pages(spark, [])).collect() == []
    assert _extract_texts(spark, model, LAYOUTS[:1]) == ["\n\n".join(CONTENT_BLOCKS)]

"""Tests for main-text extraction: exact inference, supervised training and varied page layouts.

All pages, notices and reader comments are synthetic.
"""

import html
import itertools
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import generate_text, read_arrow_table
from tests.support import row_multiset, rows
from tillworks.llm import extraction
from tillworks.llm.corpus import read_pages
from tillworks.llm.queries import page_main_texts
from tillworks.llm.sum_product import compute_marginals

FIRST, SECOND, NOISE = (
    " ".join(generate_text(60, seed).split()) + "." for seed in range(3)
)
STORY = f"<h1>A title</h1><p>{FIRST}<p>So it is.</p><h2>More</h2><p>{SECOND}</p>"
STORY_TEXT = f"A title\n{FIRST}\nSo it is.\nMore\n{SECOND}"
MENU = "<ul>" + "<li><a href='/'>Home page</a>" * 5 + "</ul>"
COMMENT_HTML = f"<article><p>{NOISE}</p></article>"

LAYOUTS = {
    "landmarks": f"<header>Site</header><nav>{MENU}</nav><main><article>{STORY}</article>"
    f"<section id=comments>{COMMENT_HTML * 9}</section></main><aside><p>{NOISE}</aside><footer>© Site",
    "furniture inside": f"<article>{STORY}<div class='adSlot'><p>{NOISE}</div>{MENU}"
    f"<form><p>{NOISE}</form><p hidden>{NOISE}</p>"
    f"<div class=comments>{COMMENT_HTML * 9}</div></article>",
    "class names": f"<div class=cookie-bar>{NOISE}</div><div class='wrap has-sidebar'>"
    f"<div class=post-body>{STORY}</div></div><div id=footer>Imprint</div>",
    "no marks": f"<div>{MENU}</div><div><div>{STORY}</div><div><p>Buy now</p>{MENU}</div></div>"
    "<div>© Site. All rights reserved.</div>",
    "table": f"<table><tr><td>{MENU}<td>{STORY}<tr><td>Log in</table>",
    "divisions": f"<div>{MENU}</div><div><h1>A title</h1><div>{FIRST}</div><div>So it is.</div>"
    f"<div>More</div><div>{SECOND}</div></div><div>Contact us</div>",
    "title in a header": f"<article><header><h1>A title</h1><p>By N. N.</header>{STORY[16:]}",
    "filed under topics": f"<article class='post tag-cookies category-social'>{STORY}</article>"
    f"<div id=comments>{COMMENT_HTML * 9}</div>",
    "layout switches": f"<main class='withSidebar no-ads'>{STORY}</main><aside>{COMMENT_HTML * 9}",
    "styled headings": f"<article>{STORY.replace('<h2>', '<h2 class=section-header>')}</article>",
    "anchored headings": f"<article>{STORY.replace('<h2>', '<h2 id=side-effects>')}</article>",
    "inside a form": f"<form><nav>{MENU}</nav><div>{STORY}</div></form>",
}


def extract_page_text(page: str | None, model) -> str:
    (blocks,) = extraction.content_marginals([page], model)
    return "\n".join(block for block, probability in blocks if probability > 0.5)


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return extraction.fit_content_model(
        extraction.label_by_markup(read_pages(spark, data_dir))
    )


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([-1, 0, 1, 1, 0, 2, -1, 6])
    depths = np.array([0, 1, 2, 2, 1, 3, 0, 1])
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 8)
    couplings = rng.normal(0, 2, (8, 2, 2))
    nodes = np.zeros(8)
    pairs = np.zeros((8, 2, 2))
    total = 0
    children = np.flatnonzero(depths)
    for labels in map(np.array, itertools.product([0, 1], repeat=8)):
        pair_indices = children, labels[parents[children]], labels[children]
        weight = np.exp(log_odds @ labels + couplings[pair_indices].sum())
        nodes = nodes + weight * labels
        total = total + weight
        pairs[pair_indices] += weight
    actual = compute_marginals(parents, depths, log_odds, couplings)
    assert np.allclose(actual.nodes, nodes / total) and np.allclose(
        actual.pairs, pairs / total
    )


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page in read_arrow_table(data_dir, "pages").to_pylist():
        parts = re.split(
            "<[^>]+>", re.search("(?s)<article>.*</article>", page["html"])[0]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert row_multiset(
        page_main_texts(spark, data_dir).drop("confidence")
    ) == row_multiset(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(model, layout):
    assert extract_page_text(LAYOUTS[layout], model) == STORY_TEXT


def test_training_on_labelled_pages_fixes_untrained_model_errors(spark):
    def make_page(n: int) -> tuple:
        lines = [
            " ".join(generate_text(40, n).split()),
            *(f"Source {n}.{k}" for k in range(2 + n % 3)),
        ]
        sources = "".join(f"<li><a>{line}</a>" for line in lines[1:])
        markup = f"<nav>{MENU}</nav><article><p>{lines[0]}<ol>{sources}</ol></article>"
        return n, markup, "\n".join(lines)

    schema = "page_id long, html string, main_text string"
    labelled_df = spark.createDataFrame(
        [*map(make_page, range(20)), (20, None, None)], schema
    )
    trained_model = extraction.fit_content_model(labelled_df)
    for _, held_out, text in map(make_page, range(30, 35)):
        assert (
            extract_page_text(held_out, extraction.ContentModel())
            != text
            == extract_page_text(held_out, trained_model)
        )


def test_handles_edge_case_pages_and_empty_input(spark, model):
    cases = [
        (None, ""),
        ("", ""),
        (
            "<title>Only</title><script>let a = '<p>x</p>'</script><style>p {}</style>",
            "",
        ),
        (
            "<article><p> a &amp;\n\t<b>b</b>&#x21;<br>c<!-- d --> 1 < 2",
            "a & b!\nc 1 < 2",
        ),
        ("<article><![odd]></div></p><p>cut<p class='o", "cut"),
        ("<article><p>&#" + "9" * 5000 + ";", "�"),
        ("<article>" + "<div>" * 5000 + "deep", "deep"),
        ("<article>" + f"<p>{FIRST}" * 5000, "\n".join([FIRST] * 5000)),
        (FIRST, FIRST),
        (FIRST, FIRST),
    ]
    schema = "page_id long, url string, html string"
    pages_df = spark.createDataFrame([(None, None, page) for page, _ in cases], schema)
    result_df = extraction.extract_main_text(
        pages_df.withColumn("text", lit("clash")), model
    )
    assert rows(result_df, "text", "n_chars") == [
        (text, len(text)) for _, text in cases
    ]

    empty_df = pages_df.limit(0)
    untrained_model = extraction.fit_content_model(extraction.label_by_markup(empty_df))
    assert extraction.extract_main_text(empty_df, untrained_model).count() == 0

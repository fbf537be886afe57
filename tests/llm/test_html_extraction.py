"""Test HTML parsing, marginals against brute force, and extraction on held-out synthetic pages."""

import random
from itertools import product

import numpy as np
import pytest

from dockpulse.llm.html_extraction import (
    TreeBatch,
    extract_main_text,
    fit_content_model,
)
from dockpulse.llm.html_tree import parse_page
from tests.llm.texts import generate_text
from tests.rows import collect_records

LABELLED_SCHEMA = "html string, blocks array<string>"


@pytest.mark.parametrize(
    "html, runs",
    [
        ("<p>a <b>b</b>c<br>d\n e</p> f", ["a bc d e", "f"]),
        ("<p>&lt;&eacute;&#x41;&amp;amp;&nbsp;x", ["<éA&amp; x"]),
        (
            "<title>t</title><script>x = '</p>'</script><!-- <p>c --><style>p{}</style>a",
            ["a"],
        ),
        ("<ul><li>a<li><b>b</ul></div></p>c", ["a", "b", "c"]),
        ("a<span hidden>b<span>c</span>d</span><svg><text>e</text></svg>f", ["af"]),
        ("<p>fish & chips &co", ["fish & chips &co"]),
        ("<p>cut off <a href='x", ["cut off"]),
        ("<![odd]>a<![endif]>", ["a"]),
        ("<p>&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(9),
)
def test_parse_page_extracts_text_runs(html, runs):
    assert [node.text for node in parse_page(html) if node.text] == runs


def test_message_passing_computes_exact_marginals():
    page_parents = [[-1, 0, 0, 1, 1, 4, 2], [-1], [-1, 0, 1]]
    trees = TreeBatch(page_parents)
    node_count = len(trees.parents)
    potentials = np.random.default_rng(1).normal(size=(node_count, 2, 2))
    expected = np.zeros_like(potentials)
    for labels in map(np.array, product([0, 1], repeat=node_count)):
        indices = (
            np.arange(node_count),
            np.where(trees.parents < 0, 1, labels[trees.parents]),
            labels,
        )
        expected[indices] += np.exp(potentials[indices].sum())
    joint, log_partition = trees.infer(potentials)
    assert log_partition == pytest.approx(np.log(expected[0].sum()))
    assert joint == pytest.approx(expected / expected[0].sum())


def made_up_page(seed):
    """Return HTML and article blocks for a page whose comments and sidebar resemble the article."""
    rng = random.Random(seed)

    def generate_paragraphs():
        texts = [
            generate_text(rng.randint(2, 60), rng.random())
            for _ in range(rng.randint(1, 5))
        ]
        return texts, "".join(f"<p>{text}</p>" for text in texts)

    title, (blocks, body) = generate_text(4, seed), generate_paragraphs()
    parts = [
        f"<div class='post'><h1>{title}</h1>{body}<div class='ad'>{generate_text(9, -seed)}</div></div>",
        f"<div id='comments'><div>{generate_paragraphs()[1]}</div></div>",
        f"<aside>{generate_paragraphs()[1]}</aside>",
        "<ul><li><a href='/'>Home</a><li><a href='/a'>About</a></ul>",
    ]
    return f"<body>{''.join(rng.sample(parts, 4))}</body>", [title, *blocks]


@pytest.fixture(scope="module")
def model(spark):
    pages = [
        *map(made_up_page, range(60)),
        (None, []),
        ("<p>unlabelled", None),
        ("", [None]),
    ]
    return fit_content_model(spark.createDataFrame(pages, LABELLED_SCHEMA))


def test_extracts_exact_article_text_from_held_out_pages(spark, model):
    pages_df = spark.createDataFrame(
        map(made_up_page, range(100, 160)), LABELLED_SCHEMA
    )
    for page in collect_records(extract_main_text(pages_df, model)):
        assert page["text"] == " ".join(page["blocks"])


def test_handles_null_empty_duplicate_long_and_deeply_nested_pages(spark, model):
    html, blocks = made_up_page(7)
    long_html = html.replace("</h1>", "</h1>" + "<p>again and again</p>" * 5000)
    rows = [
        (0, None),
        (1, ""),
        (2, html),
        (2, html),
        (3, long_html),
        (None, "<div>" * 3000 + "<p></p>"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "1 AS text"
    )
    assert collect_records(extract_main_text(pages_df, model), "page_id", "text") == [
        (None, ""),
        (0, ""),
        (1, ""),
        *[(2, " ".join(blocks))] * 2,
        (3, " ".join([blocks[0], *["again and again"] * 5000, *blocks[1:]])),
    ]


def test_model_fitted_without_labelled_pages_keeps_all_text(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    model = fit_content_model(empty_df)
    assert extract_main_text(empty_df, model).isEmpty()
    page_df = spark.createDataFrame(
        [("<nav>a</nav>" + "<div>" * 3000 + "b", [])], LABELLED_SCHEMA
    )
    assert collect_records(extract_main_text(page_df, model), "text") == [("a b",)]

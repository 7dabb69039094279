"""Test exact sum-product inference and main text extraction on held-out synthetic pages."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from galewire.llm.main_text import (
    FRAME,
    STATES,
    fit_extractor,
    sum_product,
    with_main_text,
)
from galewire.llm.page_features import Forest
from galewire.llm.page_tree import PageTree
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    generate_text,
)

MENU = '<nav><ul><li><a href="/">Home</a><li><a href="/">News</a></ul></nav>'


def page(seed: int, paragraphs: int | None = None) -> tuple[str, str]:
    rng = random.Random(seed)

    def generate_sentence() -> str:
        return generate_text(rng.getrandbits(30), rng.randint(2, 40)) + "."

    blocks = [generate_sentence() for _ in range(paragraphs or rng.randint(2, 8))]
    boilerplate = [
        f'<div class="{css_class}"><p>{generate_sentence()}</p><p>{generate_sentence()}</p></div>'
        for css_class in ("ad", "comments", "sidebar")
    ]
    rng.shuffle(boilerplate)
    tag = rng.choice(["article", "div"])
    article = f"<{tag}><h1>{blocks[0]}</h1>{boilerplate[0]}{''.join(f'<p>{block}' for block in blocks[1:])}</{tag}>"
    if seed % 10 == 0:
        article, blocks = "", []
    return (
        f"<body>{MENU}{boilerplate[1]}{article}{boilerplate[2]}<footer>{generate_sentence()}</footer>",
        "\n\n".join(blocks),
    )


@pytest.fixture(scope="module")
def weights(spark):
    rows = [*map(page, range(200)), page(1), (None, "x"), ("<p>x", None), ("", "")]
    return fit_extractor(
        with_conflicting_columns(
            spark.createDataFrame(rows, "html string, text string")
        ),
        sample_size=150,
    )


def test_marginals_match_brute_force():
    forest = Forest(["<div><p>a</p>b</div>c", ""])
    nodes = np.arange(len(forest.parent))
    scores = np.random.default_rng(1).normal(
        0, 2, (len(nodes), len(STATES), len(STATES))
    )
    labellings = np.array(list(product(STATES, repeat=len(nodes))))
    parent_states = np.where(
        forest.parent == nodes, FRAME, labellings[:, forest.parent]
    )
    potentials = np.exp(scores[nodes, parent_states, labellings].sum(axis=1))
    marginals, _, log_partition = sum_product(forest, scores)
    assert log_partition == pytest.approx(np.log(potentials.sum()))
    assert marginals.T == pytest.approx(
        np.array([potentials @ (labellings == state) for state in STATES])
        / potentials.sum()
    )


# The HTML is intentionally malformed.
@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p><b>un<i>closed</i><br>bold<p> a \n b&nbsp;&amp;lt; &#x1F600;</p>",
            ["unclosed bold", "a b &lt; 😀"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><style>p{}</style>1 < 2',
            ["1 < 2"],
        ),
        (
            '<p title="a>b">x<span hidden>no<span>no</span>no</span>y</div></p><![odd]>z<a href="',
            ["xy", "z"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><ul><li>d<ul><li>e</ul><li>f</ul>g",
            list("abcdefg"),
        ),
        (
            "<b><p>one</b> two</p><svg><title>no</title><path/></svg><button>no</button>",
            ["one two"],
        ),
    ],
)
def test_parses_visible_text_blocks(html, blocks):
    assert [node.text for node in PageTree(html).nodes if node.text] == blocks


def test_extracts_text_from_held_out_and_edge_case_pages(spark, weights):
    rows = [
        *map(page, range(1000, 1100)),
        page(1001),
        page(1, paragraphs=8000),
        (None, ""),
        ("", ""),
        (MENU, ""),
    ]
    rows.append(("<div>" * 3000, ""))
    result_df = with_main_text(
        with_conflicting_columns(
            spark.createDataFrame(rows, "html string, wanted string"), "text"
        ),
        weights,
    )
    assert_conflicting_columns_preserved(result_df)
    assert [row.text == row.wanted for row in result_df.collect()] == [True] * len(rows)


def test_empty_input(spark, weights):
    empty_df = spark.createDataFrame([], "html string, text string")
    assert with_main_text(empty_df, weights).collect() == []
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_extractor(empty_df)

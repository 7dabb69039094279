"""Test that n-best segmentations match an exhaustive search and decode to the original text."""

from __future__ import annotations

import random
from heapq import nlargest

import pytest
from pyspark.sql.functions import array_prepend, col, posexplode, transform
from sentencepiece import SentencePieceProcessor

from galewire.llm.frames import vocabulary_path
from galewire.llm.piece_lattice import PieceModel
from galewire.llm.segmentation import (
    DEFAULT_MODEL,
    alternative_ids,
    decoded,
    with_segmentations,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    generate_text,
    table,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(vocabulary_path(DEFAULT_MODEL))


def reference_nbest_scores(
    text: str, model: PieceModel, piece_scores: dict[str, float], n: int
) -> list[float]:
    """Return the n best segmentation scores, tracking the top n at each character of the full text."""
    text, best_scores = text and f" {text}", [[0.0]]
    for end in range(1, len(text) + 1):
        edge_scores = {
            end
            - 1: sum(
                model.scores[model.byte_ids[byte]] for byte in text[end - 1].encode()
            )
        }
        edge_scores |= {
            start: piece_scores[text[start:end]]
            for start in range(max(end - 16, 0), end)
            if text[start:end] in piece_scores
        }
        best_scores.append(
            nlargest(
                n,
                (
                    prefix_score + edge_score
                    for start, edge_score in edge_scores.items()
                    for prefix_score in best_scores[start]
                ),
            )
        )
    return best_scores[-1]


def collect_ranked_segmentations(segmented_df, model: PieceModel):
    ids = array_prepend(
        transform(
            "alternatives", lambda alternative: alternative_ids("ids", alternative)
        ),
        col("ids"),
    )
    scores = array_prepend("alternatives.score", col("score")).alias("scores")
    ranked_df = segmented_df.select(
        "text", scores, posexplode(ids).alias("place", "path")
    )
    return ranked_df.withColumn("again", decoded("path", model)).collect()


@pytest.mark.parametrize("n", [1, 2, 7])
def test_nbest_matches_exhaustive_search(spark, model, n):
    rng = random.Random(3)
    texts = [
        "",
        " ",
        "a",
        "7",
        "Hello,   world",
        "the the the",
        "a" * 200,
        " " * 3000,
        "Привет 😀\U0001fae0 漢字\n▁x",
    ]
    texts += [generate_text(seed, seed) for seed in range(30)] + [
        "".join(rng.choices("the é  .", k=25)) for _ in range(30)
    ]
    texts = list(set(texts))
    actual = collect_ranked_segmentations(
        with_segmentations(table(spark, list(enumerate(texts))), model, n), model
    )
    piece_scores = {
        model.spellings[token_id].decode(): model.scores[token_id]
        for token_id in model.ordinary_ids
    }
    assert {row.text: row.scores for row in actual} == {
        text: reference_nbest_scores(text, model, piece_scores, n) for text in texts
    }
    assert all(
        model.scores[row.path].sum() == row.scores[row.place] and row.again == row.text
        for row in actual
    )
    assert len({tuple(row.path) for row in actual}) == len(actual)
    reference_tokenizer = SentencePieceProcessor(
        model_file=vocabulary_path(DEFAULT_MODEL)
    )
    assert all(
        reference_tokenizer.decode(row.path) == row.text for row in actual if row.path
    )


def test_edge_case_rows_round_trip(spark, model):
    segmented_df = with_segmentations(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS), "ids", "score"), model, 2
    )
    assert_conflicting_columns_preserved(segmented_df)
    actual = collect_ranked_segmentations(segmented_df, model)
    assert sum(row.place == 0 for row in actual) == len(EDGE_CASE_ROWS)
    assert all(row.again == (row.text or "") for row in actual)
    assert with_segmentations(table(spark, [(1, None)]), model).collect() == [
        (1, None, [], 0, [])
    ]
    assert with_segmentations(table(spark, []), model).collect() == []


def test_decodes_sentencepiece_ids_and_invalid_ids(spark, model):
    reference_tokenizer = SentencePieceProcessor(
        model_file=vocabulary_path(DEFAULT_MODEL)
    )
    # The last IDs are intentionally invalid: out of range, null, and a truncated UTF-8 sequence.
    rows = [
        ([1, *reference_tokenizer.encode(" Grüß 😀\n"), 2],),
        (None,),
        ([-1, 10**6, None],),
        ([model.byte_ids[0xC3]],),
    ]
    actual = (
        spark.createDataFrame(rows, "ids array<int>")
        .select(decoded("ids", model))
        .collect()
    )
    assert [text for (text,) in actual] == [" Grüß 😀\n", "", "⁇  ⁇  ⁇ ", "�"]

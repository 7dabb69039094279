"""Test the projection index for high nearest-neighbour recall, exact scores and early termination."""

from __future__ import annotations

import math

import numpy as np
import pytest

from galewire.llm.neighbours import ProjectionIndex
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns


def search_neighbours(spark, rows: list[tuple], **options):
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
        "id",
        "cell",
        "score",
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return ProjectionIndex(vectors_df, **options).search(queries_df)


@pytest.mark.parametrize("shape", ["uniform", "uneven lengths", "clustered"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((4000, 48))
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 0.7, (4000, 1))
    if shape == "clustered":
        vectors += 8 * rng.standard_normal((41, 48))[np.arange(4000) % 41]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors.astype(np.float32).astype(float)
    actual = search_neighbours(
        spark, list(enumerate(vectors.tolist())), shard_rows=500, sample_size=1000
    ).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 20)
        for vec_id in np.argsort(-scores[query_id])[:20].tolist()
    }
    assert len(actual) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.95 * len(ground_truth)
    assert all(
        math.isclose(row.score, scores[row.query_id, row.vec_id], rel_tol=1e-12)
        for row in actual
    )
    if shape == "clustered":
        assert np.mean([row.verified for row in actual]) < 4000 / 3


def test_breaks_ties_among_many_duplicates_by_smallest_id(spark):
    vectors = np.random.default_rng(5).integers(1, 4, (600, 5)).astype(float)
    vectors[::3] = 3
    result_df = search_neighbours(
        spark, list(enumerate(vectors.tolist())), k=5, shard_rows=10, sample_size=32
    )
    expected = [
        (query_id, rank, vec_id, 3 * float(vectors[query_id].sum()))
        for query_id in range(0, 600, 20)
        for rank, vec_id in enumerate(
            [
                duplicate_id
                for duplicate_id in range(0, 600, 3)
                if duplicate_id != query_id
            ][:5],
            1,
        )
    ]
    assert_rows_equal(result_df.drop("verified"), expected)


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [-1.0]),
        (2, [0.5, 0.5, 9.0]),
        (3, [1.0, 1.0]),
        (3, [2.0, 0.0]),
    ]
    rows += [
        (None, [5.0, 5.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
    ]
    assert_rows_equal(
        search_neighbours(spark, rows).drop("verified"),
        [(0, 1, 3, 2.0), (0, 2, 2, 1.5), (0, 3, 1, -1.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    assert search_neighbours(spark, rows).collect() == []

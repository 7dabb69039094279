"""Approximate maximum inner product search using a kd-tree over random projections (Sun et al., 2014).

An extra coordinate maps all vectors onto the unit sphere, where maximizing the inner product is the same as
minimizing the distance (Neyshabur and Srebro, 2015). Gaussian projections are 2-stable: a squared projected
distance is the true one times a chi-square variable. A query probes the tree's leaves in order of projected
distance and verifies their vectors. It terminates early once the next leaf is so far away that the
probability of it holding a vector better than the current k-th is below ``1 - confidence``.

The top levels of the tree partition the vectors into shards. A query searches the nearest shard first, and
then only those that the same test can't prune. How well pruning works depends on the data: where neighbours
are barely closer than other vectors, most leaves are visited.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    when,
)

from galewire.llm.batches import (
    list_array_from_offsets,
    sizes_to_offsets,
    positions_within_runs,
    mix64,
    slices_by_size,
)
from galewire.llm.frames import read_table
from galewire.llm.kd_tree import BoundingBoxes, KdTree
from galewire.operators.sizing import checkpoint, measure

_LEAF_ROWS = 32
_QUERY_BATCH_SIZE = 2048
_ROUNDING_TOLERANCE = 1e-12


def _to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    sizes = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :width]


@dataclass(frozen=True)
class _ProjectionSpace:
    """A random projection, with the maximum vector norm (``longest``) and the chi-square ``quantile`` for pruning."""

    directions: np.ndarray
    longest: float
    quantile: float

    @staticmethod
    def draw(
        width: int, max_norm: float, projections: int, confidence: float
    ) -> _ProjectionSpace:
        variance = 2 / (9 * projections)
        wilson_hilferty = (
            projections
            * (1 - variance + NormalDist().inv_cdf(confidence) * math.sqrt(variance))
            ** 3
        )
        return _ProjectionSpace(
            np.random.default_rng(0).standard_normal((width + 1, projections)),
            max_norm,
            wilson_hilferty,
        )

    def matrix(self, embeddings: pa.Array) -> np.ndarray:
        return _to_matrix(embeddings, len(self.directions) - 1)

    def points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return (
            np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))])
            @ self.directions
        )

    def aim(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's projected point and an upper bound on its score."""
        norms = np.linalg.norm(queries, axis=1).clip(np.finfo(float).tiny)
        return queries / norms[:, None] @ self.directions[:-1], norms * self.longest

    def reach(self, thresholds: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
        """Return the squared search radius in projected space, beyond which scores above ``thresholds`` are unlikely."""
        return self.quantile * (2 - 2 * thresholds / max_scores + _ROUNDING_TOLERANCE)


class _Shard:
    """An in-memory shard of vectors, grouped by the leaves of a local kd-tree. A task holds one at a time."""

    def __init__(self, space: _ProjectionSpace, rows: pa.Table):
        vectors = space.matrix(rows["embedding"])
        points = space.points(vectors)
        leaves = KdTree.fit(points, len(points) / _LEAF_ROWS).leaves_of(points)
        order = np.argsort(leaves, stable=True)
        self.space = space
        self.ids = rows["id"].to_numpy()[order]
        self.vectors = vectors[order]
        self.offsets = np.append(
            np.flatnonzero(np.diff(leaves[order], prepend=-1)), len(order)
        )
        self.boxes = BoundingBoxes.around(points[order], self.offsets)

    def search(self, rows: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query with its top-k ``vec_id`` and ``score`` in this shard and the count of vectors ``verified``."""
        queries = self.space.matrix(rows["embedding"])
        query_ids = rows["id"].to_numpy()
        (points, max_scores), thresholds = (
            self.space.aim(queries),
            rows["to_beat"].to_numpy().copy(),
        )
        distances = self.boxes.squared_distances(points)
        # Each step probes twice as many of a query's nearest leaves, so that queries share matrix products.
        steps = np.log2(distances.argsort(axis=1).argsort(axis=1) + 1).astype(np.int8)
        hit_queries, hit_ids, scores, num_verified = (
            np.zeros(0, int),
            np.zeros(0, int),
            np.zeros(0),
            np.zeros(len(rows), int),
        )
        for step in range(steps.max() + 1):
            probe_mask = (steps == step) & (
                distances <= self.space.reach(thresholds, max_scores)[:, None]
            )
            num_verified += probe_mask @ np.diff(self.offsets)
            hits = [(hit_queries, hit_ids, scores)]
            for leaf in np.flatnonzero(probe_mask.any(axis=0)):
                active = np.flatnonzero(probe_mask[:, leaf])
                leaf_slice = slice(*self.offsets[leaf : leaf + 2])
                is_candidate = (
                    queries[active] @ self.vectors[leaf_slice].T
                    >= (thresholds - _ROUNDING_TOLERANCE * max_scores)[active, None]
                )
                query_idx, vector_idx = np.nonzero(
                    is_candidate & (query_ids[active, None] != self.ids[leaf_slice])
                )
                # Sum in a fixed order so that identical vectors get exactly equal scores.
                exact_scores = (
                    queries[active[query_idx]] * self.vectors[leaf_slice][vector_idx]
                ).sum(axis=1)
                hits.append(
                    (active[query_idx], self.ids[leaf_slice][vector_idx], exact_scores)
                )
            hit_queries, hit_ids, scores = map(np.concatenate, zip(*hits))
            order, rank = np.lexsort(
                (hit_ids, -scores, hit_queries)
            ), positions_within_runs(np.bincount(hit_queries))
            np.maximum.at(
                thresholds,
                hit_queries[order[rank == k - 1]],
                scores[order[rank == k - 1]],
            )
            hit_queries, hit_ids, scores = (
                column[order[rank < k]] for column in (hit_queries, hit_ids, scores)
            )
        offsets = np.searchsorted(hit_queries, np.arange(len(rows) + 1))
        results = {
            "to_beat": thresholds,
            "vec_id": list_array_from_offsets(offsets, hit_ids),
            "score": list_array_from_offsets(offsets, scores),
        }
        return pa.record_batch(
            {
                "id": rows["id"],
                "embedding": rows["embedding"],
                **results,
                "verified": num_verified,
            }
        )


def _get_valid_embeddings(rows: DataFrame, id_column: str) -> DataFrame:
    dtype = (
        "array<float>"
        if rows.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vectors = rows.selectExpr(
        f"bigint({id_column}) AS id", f"CAST(embedding AS {dtype}) AS embedding"
    )
    max_abs = expr("greatest(array_max(embedding), -array_min(embedding))")
    is_valid = (
        expr("id IS NOT NULL AND NOT exists(embedding, x -> x IS NULL)")
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    return (
        vectors.filter(is_valid)
        .groupBy("id")
        .agg(F.max("embedding").alias("embedding"))
    )


class ProjectionIndex:
    """An index over ``vec_id`` and ``embedding`` for top-``k`` inner product search.

    The top-level tree is fitted on at most ``sample_size`` vectors, and all vectors are then assigned to
    its cells. A cell with far more than ``shard_rows`` rows is hash-partitioned into several shards. Among
    duplicate vectors only the ``k + 1`` smallest ids can appear in a result, so only those are indexed.

    For both vectors and queries, a row is dropped if its id is null, or its vector is null, empty, zero,
    or contains a null or non-finite value. Rows are deduplicated by id, keeping the greatest vector. Short
    vectors are zero-padded. Other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        k: int = 20,
        confidence: float = 0.95,
        projections: int = 8,
        shard_rows: int = 8192,
        sample_size: int = 2**16,
    ):
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("id")
        )
        measured = measure(
            _get_valid_embeddings(vectors, "vec_id")
            .withColumn("copy", duplicate_rank)
            .filter(col("copy") <= k + 1)
            .drop("copy"),
            width=F.max(size("embedding")),
            longest=expr(
                "sqrt(max(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)))"
            ),
        )
        space = _ProjectionSpace.draw(
            measured.figures["width"] or 1,
            measured.figures["longest"] or 1.0,
            projections,
            confidence,
        )

        @arrow_udf("array<double>")
        def project(embeddings: pa.Array) -> pa.Array:
            return list_array_from_offsets(
                np.arange(len(embeddings) + 1) * projections,
                space.points(space.matrix(embeddings)).ravel(),
            )

        sampled = measured.frame.sample(
            min(1.0, sample_size / max(measured.rows, 1)), seed=0
        )
        sample_points = _to_matrix(
            sampled.select(project("embedding")).limit(sample_size).toArrow()[0],
            projections,
        )
        top_tree = KdTree.fit(
            sample_points, min(measured.rows / shard_rows, len(sample_points) / 8)
        )

        @arrow_udf("long")
        def assign_cell(points: pa.Array) -> pa.Array:
            return pa.array(top_tree.leaves_of(_to_matrix(points, projections)))

        assigned = checkpoint(
            measured.frame.withColumn("point", project("embedding")).withColumn(
                "cell", assign_cell("point")
            )
        )
        bounds = [
            array(*(agg_fn(col("point")[axis]) for axis in range(projections)))
            for agg_fn in (F.min, F.max)
        ]
        # Safe to collect: there are fewer cells than sampled vectors.
        cells = assigned.groupBy("cell").agg(
            ceil(count("*") / (2 * shard_rows)), *bounds
        )
        cells = cells.toDF("cell", "parts", "lower", "upper").toArrow().sort_by("cell")
        self.k, self._space, self._cells = k, space, cells
        shard_counts = broadcast(
            vectors.sparkSession.createDataFrame(cells.select(["cell", "parts"]))
        )
        part = expr("pmod(xxhash64(id), parts) AS part")
        self._vectors = assigned.join(shard_counts, "cell").select(
            "cell", part, "id", "embedding"
        )

    def _routed(self, queries: DataFrame, at_home: bool) -> DataFrame:
        """Route each query to its nearest shard if ``at_home``, otherwise to all other shards in its search radius."""
        space = self._space
        shard_counts = self._cells["parts"].to_numpy()
        bounds = (
            _to_matrix(self._cells[name], space.directions.shape[1])
            for name in ("lower", "upper")
        )
        boxes = BoundingBoxes(*bounds)
        shard_offsets = sizes_to_offsets(shard_counts)
        cell = np.repeat(self._cells["cell"].to_numpy(), shard_counts)
        part = positions_within_runs(shard_counts)

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in slices_by_size(np.full(len(batch), 64 * len(cell)))
            ):
                points, max_scores = space.aim(space.matrix(rows["embedding"]))
                distances = boxes.squared_distances(points)
                query_idx = np.arange(len(rows))
                nearest = distances.argmin(axis=1)
                shard_idx = (
                    shard_offsets[nearest]
                    + mix64(rows["id"].to_numpy()).view(np.int64)
                    % shard_counts[nearest]
                )
                if not at_home:
                    probe_mask = np.repeat(
                        distances
                        <= space.reach(rows["to_beat"].to_numpy(), max_scores)[:, None],
                        shard_counts,
                        1,
                    )
                    probe_mask[query_idx, shard_idx] = False
                    query_idx, shard_idx = np.nonzero(probe_mask)
                yield rows.take(query_idx).append_column(
                    "cell", cell[shard_idx]
                ).append_column("part", part[shard_idx])

        routable = queries.select("id", "embedding", "to_beat").filter(
            lit(len(cell) > 0)
        )
        return routable.mapInArrow(
            route, f"{routable.schema.toDDL()}, cell long, part long"
        )

    def _searched(self, routed: DataFrame) -> DataFrame:
        """Search the shards. A task loads each shard's vectors first, then streams its queries in batches."""
        space, k = self._space, self.k

        def split_by_key(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
            for batch in batches:
                keys = np.column_stack(
                    [batch[name].to_numpy() for name in ("cell", "part", "asks")]
                )
                key_changes = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
                starts = np.union1d(
                    key_changes, np.arange(0, len(batch), _QUERY_BATCH_SIZE)
                )
                for start, end in zip(starts, [*starts[1:], len(batch)]):
                    yield tuple(keys[start]), batch[start:end]

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard = None
            for (_, _, is_query), group in groupby(
                split_by_key(batches), lambda keyed_batch: keyed_batch[0]
            ):
                if is_query:
                    yield from (shard.search(rows, k) for _, rows in group)
                else:
                    shard = _Shard(
                        space, pa.Table.from_batches(rows for _, rows in group)
                    )

        combined = self._vectors.withColumn("asks", lit(0)).unionByName(
            routed.withColumn("asks", lit(1)), True
        )
        query_schema = combined.select("id", "embedding", "to_beat").schema.toDDL()
        ordered = combined.repartition("cell", "part").sortWithinPartitions(
            "cell", "part", "asks", "id"
        )
        return ordered.mapInArrow(
            search_partition,
            f"{query_schema}, vec_id array<long>, score array<double>, verified long",
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each neighbour's 1-based ``rank``, ``vec_id`` and ``score`` for rows of ``query_id`` and ``embedding``.

        Scores are exact in double precision, and ties are broken by the smaller id. The vector with the
        query's own id is excluded. ``verified`` counts the vectors that the query was compared with.
        """
        valid_queries = _get_valid_embeddings(queries, "query_id").withColumn(
            "to_beat", lit(-math.inf)
        )
        first_pass = checkpoint(
            self._searched(self._routed(valid_queries, at_home=True))
        )
        all_results = first_pass.union(
            self._searched(self._routed(first_pass, at_home=False))
        )
        # A shard adds at most k hits per query, and none unless they beat those from the query's nearest shard.
        hits = expr(
            "zip_with(score, vec_id, (score, vec_id) -> (-score AS distance, vec_id, score))"
        )
        hits = when(size("score") > 0, hits)
        top_k = F.slice(sort_array(flatten(collect_list(hits))), 1, self.k).alias(
            "nearest"
        )
        merged = all_results.groupBy("id").agg(
            top_k, F.sum("verified").alias("verified")
        )
        ranked = merged.select("id", "verified", posexplode("nearest"))
        return ranked.selectExpr(
            "id AS query_id", "pos + 1 AS rank", "col.vec_id", "col.score", "verified"
        )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours, excluding itself, of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter("vec_id % 20 = 0").selectExpr(
        "vec_id AS query_id", "embedding"
    )
    return ProjectionIndex(vectors).search(queries)

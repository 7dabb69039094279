"""Group rows that overlap in space and time, directly or transitively, without enumerating all pairs.

In a dense bucket nearly all rows overlap, so the edge count is quadratic even though a few edges per
row are enough to connect it. Rows are therefore first joined to a sample of each dense bucket. Only those
left outside their bucket's largest component are then tested against all rows, which makes the result
exact (after Sutton, Ben-Nun and Barak, IPDPS 2018).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr

from galewire.functions.times import time_slot, time_slots_between
from galewire.operators.components import connected_components
from galewire.operators.sizing import measure, repartition_if_small
from galewire.operators.skew import broadcast_or_salted_join
from galewire.operators.spatial_join import ShapeIndex, index_shapes, intersecting_pairs

_BUCKET = ["_cell", "slot"]


def _find_overlap_edges(df: DataFrame, index: ShapeIndex) -> DataFrame:
    """Link each row to intersecting rows active at its start, as two periods overlap if one starts during the other."""
    starts = df.select(
        col("node").alias("src"),
        col("start").alias("began"),
        time_slot("start").alias("slot"),
        "geometry",
    )
    starts_in_period = expr("start <= began AND began < end")
    pairs = intersecting_pairs(
        starts, index, "src", starts_in_period, on=["slot"], many_points=False
    )
    return pairs.selectExpr("src", "node AS dst")


def overlap_groups(df: DataFrame, dense_threshold: int = 64) -> DataFrame:
    """Label each ``node`` that has a shape with its ``component``, the smallest node connected to it by overlaps.

    ``df`` has one row per ``node``, with a ``geometry`` and a non-empty period from ``start`` to ``end``.
    A bucket (one cell on one day) is dense if it has more than ``dense_threshold`` rows.
    """
    index = index_shapes(
        repartition_if_small(df, "node").withColumn(
            "slot", explode(time_slots_between("start", "end"))
        )
    )
    pieces = index.pieces.frame
    dense_buckets = measure(
        pieces.groupBy(*_BUCKET).count().filter(col("count") > dense_threshold)
    )
    if not dense_buckets.rows:
        return connected_components(_find_overlap_edges(df, index))

    with_counts = broadcast_or_salted_join(pieces, dense_buckets, _BUCKET, "left")
    sampled = with_counts.filter(
        f"count IS NULL OR pmod(xxhash64(node), count) < {dense_threshold}"
    ).drop("count")
    components = measure(
        connected_components(
            _find_overlap_edges(df, replace(index, pieces=measure(sampled)))
        )
    )

    dense_nodes = broadcast_or_salted_join(
        with_counts.filter("count IS NOT NULL").select(*_BUCKET, "node"),
        components,
        "node",
        "left",
    )
    members = dense_nodes.withColumn("component", coalesce("component", "node"))
    component_sizes = members.groupBy(*_BUCKET, "component").count()
    largest = component_sizes.groupBy(*_BUCKET).agg(
        expr("max((count, component)).component AS main")
    )
    unresolved = measure(
        broadcast_or_salted_join(members, largest, _BUCKET)
        .filter("component != main")
        .select("node")
        .distinct()
    )

    outgoing_edges = _find_overlap_edges(
        broadcast_or_salted_join(df, unresolved, "node", "semi"), index
    )
    incoming_edges = _find_overlap_edges(
        df,
        replace(
            index,
            pieces=measure(
                broadcast_or_salted_join(pieces, unresolved, "node", "semi")
            ),
        ),
    )
    return connected_components(
        outgoing_edges.union(incoming_edges).union(components.frame)
    )

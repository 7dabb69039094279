"""Intersection joins where both sides are dense in the same areas, such as self-joins.

On a fixed grid, candidate pairs in a dense area would grow quadratically with its row count, so the
cell size adapts to the density.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr, xxhash64

from galewire.functions.pieces import BOUNDS, PIECE_SCHEMA, Grid, make_tessellate_udf
from galewire.functions.predicates import boxes_intersect, masks_overlap
from galewire.operators.sizing import MeasuredFrame, measure
from galewire.operators.skew import broadcast_or_salted_join
from galewire.operators.spatial_join import (
    OTHER,
    OWN,
    deduplicate_by_key,
    aggregate_intersections,
    with_pieces,
)

CONTACT_GRID = Grid(level=5)
_CROWD = 256
_PIECE_COLUMNS = ("_cell", "_bucket", *(OWN + name for name in PIECE_SCHEMA.names[1:]))


def _find_splittable_buckets(pieces: DataFrame) -> DataFrame:
    """Return the dense buckets, with power-of-two cell sizes ``_dx`` and ``_dy`` that split them about 8 by 8.

    Excludes buckets where splitting can't help: all pieces overlap, or most would only be replicated.
    """
    spans = {axis: f"(max(_{axis}max) - min(_{axis}min))" for axis in "xy"}
    min_sizes = {
        axis: f"max(abs(_{axis}min) + abs(_{axis}max)) * 1e-15D + 1e-30D"
        for axis in "xy"
    }
    cell_sizes = (
        f"pow(2, ceil(log2(greatest({spans[axis]} / 8, {min_sizes[axis]})))) AS _d{axis}"
        for axis in "xy"
    )
    stats = (
        "count(*) AS pieces",
        "avg(_xmax - _xmin) AS width",
        "avg(_ymax - _ymin) AS height",
        "avg((_xmax - _xmin) * (_ymax - _ymin)) AS area",
        *(
            f"max(_{axis}min) - min(_{axis}max) > 4 * ({min_sizes[axis]}) AS apart_in_{axis}"
            for axis in "xy"
        ),
    )
    buckets = pieces.groupBy("_bucket").agg(*map(expr, (*cell_sizes, *stats)))
    replication_factor = "1 + width / _dx + height / _dy + area / _dx / _dy"
    should_split = (
        f"pieces > {_CROWD} AND (apart_in_x OR apart_in_y) AND {replication_factor} < 4"
    )
    return buckets.filter(should_split).select("_bucket", "_dx", "_dy")


def _split_dense_buckets(pieces: MeasuredFrame) -> MeasuredFrame:
    """Split dense buckets repeatedly until join candidates are near neighbours, regardless of density."""
    while (dense_buckets := measure(_find_splittable_buckets(pieces.frame))).rows:
        subdivided = broadcast_or_salted_join(
            pieces.frame, dense_buckets, "_bucket", "left"
        )
        updates = {}
        for axis in "xy":
            first, last = (
                f"floor(_{axis}{bound} / _d{axis})" for bound in ("min", "max")
            )
            subdivided = subdivided.withColumn(
                f"_{axis}", explode_outer(expr(f"sequence({first}, {last})"))
            )
            updates[f"_{axis}min"] = expr(f"greatest(_{axis}min, _{axis} * _d{axis})")
            updates[f"_{axis}max"] = expr(
                f"least(_{axis}max, (_{axis} + 1) * _d{axis})"
            )
        updates["_bucket"] = xxhash64("_bucket", "_x", "_y")
        pieces = measure(subdivided.withColumns(updates).select(*pieces.frame.columns))
    return pieces


def _bucket_pieces(df: DataFrame, grid: Grid) -> MeasuredFrame:
    pieces = with_pieces(df, make_tessellate_udf(grid)("geometry"), OWN).drop(
        "geometry"
    )
    bucketed = pieces.selectExpr(
        "*", "_cell AS _bucket", *(f"{OWN}{bound} AS _{bound}" for bound in BOUNDS)
    )
    # A piece that lies just outside its cell has inverted bounds. Its intersections are found in the adjacent cell.
    return _split_dense_buckets(
        measure(bucketed.filter("_xmin <= _xmax AND _ymin <= _ymax"))
    )


def _join_intersecting_pieces(
    pieces: MeasuredFrame,
    left: DataFrame,
    right: DataFrame,
    condition: str,
    columns: list[str],
) -> DataFrame:
    right = right.withColumnsRenamed(
        {OWN + name: OTHER + name for name in PIECE_SCHEMA.names}
    )
    is_candidate = expr(
        f"{masks_overlap(OWN, OTHER)} AND {boxes_intersect(OWN, OTHER)} AND {condition}"
    )
    # An unsplittable bucket is salted according to its exact load. A broadcast join leaves it partitioned by key.
    candidates = broadcast_or_salted_join(
        left,
        pieces.viewed_as(right),
        ["_cell", "_bucket"],
        where=is_candidate,
        left_sample=left,
    )
    return aggregate_intersections(candidates, columns).filter("_meets").drop("_meets")


def self_intersection_pairs(
    df: DataFrame, key: str, grid: Grid = CONTACT_GRID
) -> DataFrame:
    """Return each pair of distinct keys whose geometries intersect, with the smaller key on the left.

    The result has each attribute twice, as ``left_NAME`` and ``right_NAME``.
    """
    pieces = _bucket_pieces(deduplicate_by_key(df, key), grid)
    attributes = df.drop("geometry").columns
    left, right = (
        pieces.frame.selectExpr(
            *_PIECE_COLUMNS, *(f"{name} AS {side}_{name}" for name in attributes)
        )
        for side in ("left", "right")
    )
    columns = [f"{side}_{name}" for name in attributes for side in ("left", "right")]
    return _join_intersecting_pieces(
        pieces, left, right, f"left_{key} < right_{key}", columns
    )


def dense_pairs(
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    grid: Grid = CONTACT_GRID,
) -> DataFrame:
    """Return each pair of left and right keys whose geometries intersect, with the attributes of both."""
    combined = deduplicate_by_key(left, left_key).unionByName(
        deduplicate_by_key(right, right_key), allowMissingColumns=True
    )
    pieces = _bucket_pieces(combined, grid)
    sides = (
        pieces.frame.filter(f"{key} IS NOT NULL").select(
            *_PIECE_COLUMNS, *df.drop("geometry").columns
        )
        for df, key in ((left, left_key), (right, right_key))
    )
    return _join_intersecting_pieces(
        pieces, *sides, "true", combined.drop("geometry").columns
    )

"""Overlay measures between geometries: intersection lengths, intersection areas and distances.

Each measure is a sum or minimum of closed-form terms over edge pairs, so no intersection geometry is
constructed: edges are exploded into rows, then joined and aggregated. Intersection lengths and areas
require valid polygons whose parts don't overlap each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, when

from galewire.functions.pieces import Grid, signed_edges
from galewire.functions.places import great_circle_km
from galewire.functions.predicates import (
    distance_between_edges,
    pieces_intersect,
    orientation,
)
from galewire.operators.sizing import checkpoint, measure, repartition_if_small
from galewire.operators.skew import broadcast_or_salted_join
from galewire.operators.spatial_join import (
    OTHER,
    OWN,
    ShapeIndex,
    index_shapes,
    join_nearby_pieces,
    tessellate_left,
    aggregate_intersections,
)

# Edges of two polygons are joined within horizontal bands of this height. The polar bands are unbounded.
_BAND_HEIGHT = 1 / 16
_LAST_BAND = int(90 / _BAND_HEIGHT)
# Areas below this tolerance, per degree of total edge height, are treated as rounding error.
_WIDTH_EPSILON = 1e-12


def _clamp(value: str, low: str | int, high: str | int) -> str:
    return f"least(greatest({value}, {low}), {high})"


def with_length(lines: DataFrame, output_col: str) -> DataFrame:
    """Add the great-circle length of each geometry, in kilometres."""
    length_sql = f"aggregate(_edges, 0D, (km, edge) -> km + {great_circle_km('edge')}) AS {output_col}"
    return lines.withColumn("_edges", signed_edges("geometry")).selectExpr(
        *lines.columns, length_sql
    )


def _segment_fraction_at(axis: str, value: str) -> str:
    """Return SQL for the fraction along segment ``s`` at a coordinate; null if ``s`` is constant on that axis."""
    return f"try_divide({value} - s.{axis}1, s.{axis}2 - s.{axis}1)"


def _with_segments(pieces: DataFrame, grid: Grid) -> DataFrame:
    """Add each piece's ``segments`` and their total length within the cell, ``cell_km``.

    Each segment lies in the cell between the fractions ``enter`` and ``leave``.
    """
    bounds = {
        axis: (low, f"{low} + {grid.size}D")
        for axis, low in zip("xy", grid.corner_sql("_cell"))
    }
    x_fracs, y_fracs = (
        ", ".join(_segment_fraction_at(axis, bound) for bound in bounds[axis])
        for axis in "xy"
    )
    in_cell = " AND ".join(
        f"(s.{axis}1 != s.{axis}2 OR s.{axis}1 >= {low} AND s.{axis}1 < {high})"
        for axis, (low, high) in bounds.items()
    )
    entry_fraction = f"greatest(0, least({x_fracs}), least({y_fracs}))"
    segments_sql = f"""transform({OWN}edges, s -> struct(
        s.x1 AS x1, s.y1 AS y1, s.x2 AS x2, s.y2 AS y2,
        if({in_cell}, {great_circle_km("s")}, 0) AS km,
        {entry_fraction} AS enter,
        greatest({entry_fraction}, least(1, greatest({x_fracs}), greatest({y_fracs}))) AS leave))"""
    length_sql = "aggregate(segments, 0D, (km, s) -> km + s.km * (s.leave - s.enter))"
    return pieces.selectExpr(
        "*", f"{segments_sql} AS segments", f"{length_sql} AS cell_km"
    )


def _winding_integrals(edge_pairs: DataFrame) -> DataFrame:
    """Add ``km``: the winding number contribution of polygon edge ``e``, integrated along segment ``s``.

    The segment is within the edge's y range between the fractions ``low`` and ``high``, and changes
    sides at ``crossing``. Any collinear overlap with the edge counts as being on the interior side.
    """
    low, high = (
        _clamp(
            f"coalesce({_segment_fraction_at('y', y)}, if(s.y1 < {y}, 1, 0))",
            "s.enter",
            "s.leave",
        )
        for y in ("e.y1", "e.y2")
    )
    orientations = (
        f"{orientation('e', 's.x1', 's.y1')}, {orientation('e', 's.x2', 's.y2')}"
    )
    oriented_pairs = edge_pairs.selectExpr(
        "*", f"stack(1, {low}, {high}, {orientations}) AS (low, high, side1, side2)"
    )
    x_overlap = " - ".join(
        _clamp(_segment_fraction_at("x", x), "s.enter", "s.leave")
        for x in ("e.x1", "e.x2")
    )
    side_contribution = f"""CASE
        WHEN side1 > side2 THEN (crossing - low) * e.west + (high - crossing) * e.east
        WHEN side1 < side2 THEN (crossing - low) * e.east + (high - crossing) * e.west
        WHEN side1 != 0 THEN (high - low) * if(side1 > 0, e.west, e.east)
        WHEN e.y1 < e.y2 THEN (high - low) * greatest(e.west, e.east)
        WHEN (e.west - e.east) * (e.x2 - e.x1) < 0 THEN abs({x_overlap})
        ELSE 0
    END"""
    return oriented_pairs.selectExpr(
        "*",
        f"{_clamp('try_divide(side1, side1 - side2)', 'low', 'high')} AS crossing",
        f"s.km * ((low - s.enter) * e.south + (s.leave - high) * e.north + {side_contribution}) AS km",
    )


def lengths_inside(lines: DataFrame, index: ShapeIndex, key: str) -> DataFrame:
    """Return each intersecting pair of line and indexed polygon, with the intersection length ``inside_km``.

    The polygon boundary counts as inside.
    """
    group_cols = [*lines.drop("geometry").columns, *index.columns]
    candidates = join_nearby_pieces(
        _with_segments(tessellate_left(lines, index, key), index.grid), index, lines
    )
    edge_pairs = candidates.selectExpr(
        "*",
        f"explode_outer(if(({OWN}touched & ~{OTHER}filled) = 0, NULL, {OTHER}edges)) AS e",
    ).selectExpr("*", "explode_outer(if(e IS NULL, NULL, segments)) AS s")
    lengths = (
        _winding_integrals(edge_pairs)
        .groupBy(*group_cols)
        .agg(expr("sum(if(e IS NULL, cell_km, km)) AS inside_km"))
    )
    combined = lengths.unionByName(
        aggregate_intersections(candidates, group_cols), allowMissingColumns=True
    )
    totals = combined.groupBy(*group_cols).agg(
        F.max("_meets").alias("meets"), F.max("inside_km").alias("inside_km")
    )
    return totals.filter("meets").drop("meets")


def disjoint_pairs_within_distance(
    left: DataFrame, right: DataFrame, key: str, max_distance: float
) -> DataFrame:
    """Return the disjoint pairs within ``max_distance`` of each other, with their planar ``distance``."""
    index = index_shapes(right, reach=max_distance)
    group_cols = [*left.drop("geometry").columns, *index.columns]
    edge_pairs = (
        join_nearby_pieces(tessellate_left(left, index, key), index, left)
        .selectExpr(
            *group_cols,
            f"{pieces_intersect(OWN, OTHER)} AS meets",
            f"{OWN}edges",
            f"{OTHER}edges",
        )
        .selectExpr("*", f"explode_outer(if(meets, NULL, {OWN}edges)) AS e")
        .selectExpr("*", f"explode_outer(if(meets, NULL, {OTHER}edges)) AS f")
    )
    distances = edge_pairs.groupBy(*group_cols).agg(
        F.max("meets").alias("meets"),
        expr(f"min({distance_between_edges('e', 'f')}) AS distance"),
    )
    return distances.filter(~col("meets") & (col("distance") <= max_distance)).drop(
        "meets"
    )


def ring_edges(shapes: DataFrame) -> DataFrame:
    """Explode polygons into one row per ring edge ``e``, dropping the geometry column."""
    return (
        shapes.select("*", explode(signed_edges("geometry")).alias("e"))
        .drop("geometry")
        .filter("e.turn != 0")
    )


def planar_area() -> Column:
    """Return an aggregate that computes planar area from ring edges; null if they enclose no area."""
    area = expr("sum(e.turn * (e.x1 + e.x2) / 2 * (e.y2 - e.y1))")
    return when(area > _WIDTH_EPSILON * expr("sum(e.y2 - e.y1)"), area)


def x_at(edge: str, y: str) -> str:
    """Return SQL for the x coordinate of a non-horizontal edge at ``y``."""
    return f"({edge}.x1 + ({edge}.x2 - {edge}.x1) * try_divide({y} - {edge}.y1, {edge}.y2 - {edge}.y1))"


def area_overlap_fractions(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Add ``share`` to each key pair: the fraction of the left polygon's area inside the right polygon.

    The fraction is null if the left polygon has no area. ``left`` and ``right`` each have a key column
    and a geometry column. On any horizontal line, the intersection width is minus half the sum, over
    all pairs of left and right edges, of the product of their signs and their horizontal distance.
    """
    (left_key,), (right_key,) = (
        left.drop("geometry").columns,
        right.drop("geometry").columns,
    )

    def explode_bands(edges: DataFrame) -> DataFrame:
        first, last = (
            f"floor({_clamp(f'e.{y} / {_BAND_HEIGHT}D', -_LAST_BAND, _LAST_BAND)})"
            for y in ("y1", "y2")
        )
        return edges.filter("e.y1 < e.y2").selectExpr(
            "*", f"explode(sequence({first}, {last})) AS band"
        )

    left_edges = checkpoint(ring_edges(repartition_if_small(left, left_key)))
    key_pairs = measure(pairs.select(left_key, right_key))
    edge_pairs = broadcast_or_salted_join(
        broadcast_or_salted_join(explode_bands(left_edges), key_pairs, left_key),
        explode_bands(ring_edges(right)).withColumnRenamed("e", "f"),
        [right_key, "band"],
        where=expr("e.y1 < f.y2 AND f.y1 < e.y2"),
    ).selectExpr(
        "*",
        f"greatest(e.y1, f.y1, nullif(band, {-_LAST_BAND}) * {_BAND_HEIGHT}D) AS low",
        f"least(e.y2, f.y2, (nullif(band, {_LAST_BAND}) + 1) * {_BAND_HEIGHT}D) AS high",
        *(f"{x_at('e', y)} - {x_at('f', y)} AS {y}_gap" for y in ("low", "high")),
    )
    mean_gap = """if(
        low_gap * high_gap >= 0,
        abs(low_gap + high_gap) / 2,
        (low_gap * low_gap + high_gap * high_gap) / (2 * abs(low_gap - high_gap)))"""
    overlap_areas = edge_pairs.groupBy(left_key, right_key).agg(
        expr(f"-sum(e.turn * f.turn * (high - low) * {mean_gap}) / 2 AS common")
    )
    left_areas = left_edges.groupBy(left_key).agg(planar_area().alias("area"))
    pairs_with_areas = pairs.join(overlap_areas, [left_key, right_key], "left").join(
        left_areas, left_key, "left"
    )
    fraction_sql = (
        f"if(area IS NULL, NULL, {_clamp('coalesce(common, 0) / area', 0, 1)}) AS share"
    )
    return pairs_with_areas.selectExpr(*pairs.columns, fraction_sql)

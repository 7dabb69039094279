"""Dissolve overlapping polygons into one outline per group, using scanlines.

The union is computed per scanline, so a group may contain any number of polygons. Only the points where
scanlines cross the union's boundary are collected per group and assembled into rings. Those points lie on
the true boundary, so the error is confined to corners and horizontal edges.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, struct
from pyspark.sql.pandas.types import to_arrow_type

from galewire.functions.geometry import COORDINATES_TYPE, encode
from galewire.operators.coverage import cover_crossings, occupied_bands
from galewire.operators.overlay import planar_area, ring_edges
from galewire.operators.periods import so_far
from galewire.operators.sizing import checkpoint, measure, repartition_if_small
from galewire.operators.skew import broadcast_or_salted_join

# Fraction of the polygons' area that would be misplaced if all their edges were horizontal.
_MAX_ERROR = 0.002
# Intervals are padded by this fraction of the scanline spacing, so that touching intervals merge.
_EPSILON = 1e-5


def _trace_rings(
    line: np.ndarray, x: np.ndarray, enters: np.ndarray
) -> Iterator[list[int]]:
    """Yield each ring's crossing indices in order, starting from the westernmost. Shells run counter-clockwise."""
    # Crossings of two adjacent scanlines pair up from west to east. The outline runs south where a scanline enters.
    endpoints = np.lexsort(
        (np.tile(x, 2), np.concatenate([line + ~enters, line + enters]))
    ).reshape(-1, 2)
    successors = dict(
        zip(endpoints.min(axis=1).tolist(), (endpoints.max(axis=1) - len(x)).tolist())
    )
    for crossing in np.argsort(x).tolist():
        ring = []
        while crossing in successors:
            ring.append(crossing)
            crossing = successors.pop(crossing)
        if ring:
            yield ring


def _build_outline(crossings: pa.Table) -> pa.Table:
    crossings = crossings.sort_by([("line", "ascending"), ("x", "ascending")])
    line, x, enters = (crossings[name].to_numpy() for name in ("line", "x", "enters"))
    south, spacing = (crossings[name][0].as_py() for name in ("south", "spacing"))
    points = x + 1j * (south + (line + 0.5) * spacing)
    shell_ids = np.zeros(len(x), int)
    polygons = defaultdict(list)
    area = 0.0
    for ring in _trace_rings(line, x, enters):
        # The crossing just west of a hole belongs to the same polygon.
        shell_ids[ring] = ring[0] if enters[ring[0]] else shell_ids[ring[0] - 1]
        prev_points = np.roll(points[ring], 1)
        next_points = np.roll(points[ring], -1)
        cross_product = (
            (points[ring] - prev_points) * (next_points - prev_points).conj()
        ).imag
        vertices = points[ring][
            np.abs(cross_product)
            > np.abs(next_points - prev_points) * spacing * _EPSILON / 100
        ]
        if len(vertices) >= 3:
            polygons[shell_ids[ring[0]]].append(
                [[vertex.real, vertex.imag] for vertex in (*vertices, vertices[0])]
            )
            area += (
                (vertices - vertices[0]).conj() * np.roll(vertices - vertices[0], -1)
            ).imag.sum() / 2
    coordinates = pa.array([list(polygons.values())], to_arrow_type(COORDINATES_TYPE))
    return pa.table(
        {"job": crossings["job"][:1], "coordinates": coordinates, "area": [area]}
    )


def dissolve(shapes: DataFrame, key: str, group_cols: Sequence[str]) -> DataFrame:
    """Return, per group, the number of ``shapes`` with nonzero area and the ``geometry`` and ``area`` of their union.

    ``key`` uniquely identifies each shape. Nulls in ``group_cols`` are grouped like any other value.
    """
    checkpointed = checkpoint(
        shapes.select(key, struct(*group_cols).alias("group"), "geometry")
    )
    edges = checkpoint(ring_edges(checkpointed))
    widths = occupied_bands(edges, key).groupBy(key).agg(F.max("width").alias("width"))
    extent = map(
        expr,
        ("sum(abs(e.x2 - e.x1)) AS run", "min(e.y1) AS south", "max(e.y2) AS north"),
    )
    polygons = (
        edges.groupBy(key, "group")
        .agg(planar_area().alias("area"), *extent)
        .where("area IS NOT NULL")
    )
    # A horizontal edge is off by at most half a spacing. Cap the run, as a slanted sliver has a long run
    # but no horizontal edge longer than its width.
    spacing = f"2 * {_MAX_ERROR}D * sum(area) / sum(least(run, 8 * width))"
    job_aggs = (
        "count(*) AS shapes",
        "min(south) AS south",
        "max(north) AS north",
        f"{spacing} AS spacing",
    )
    jobs = polygons.join(widths, key).groupBy("group").agg(*map(expr, job_aggs))
    jobs = jobs.selectExpr(
        "*",
        "ceil((north - south) / spacing) AS lines",
        "monotonically_increasing_id() AS job",
    )
    jobs = measure(jobs)

    merged = cover_crossings(
        broadcast_or_salted_join(
            repartition_if_small(checkpointed, "group"), jobs, "group"
        )
    )
    scanline_params = jobs.viewed_as(jobs.frame.select("job", "south", "spacing"))
    crossings = broadcast_or_salted_join(
        merged, scanline_params, "job", costly_left=True
    )
    padded = crossings.withColumn(
        "x", col("x") - col("cover") * col("spacing") * _EPSILON
    )
    depth = F.sum("cover").over(
        so_far(Window.partitionBy("job", "line").orderBy("x", desc("cover")))
    )
    boundary_points = padded.withColumns(
        {"depth": depth, "enters": col("cover") == 1}
    ).where("depth = int(enters)")
    schema = f"job long, coordinates {COORDINATES_TYPE.simpleString()}, area double"
    outlines = (
        boundary_points.groupBy("job")
        .applyInArrow(_build_outline, schema)
        .join(jobs.frame, "job")
    )
    return outlines.select(
        "group.*",
        "shapes",
        encode(lit("MultiPolygon"), "coordinates").alias("geometry"),
        "area",
    )

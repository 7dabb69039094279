"""Estimate the fraction of an area covered by the union of many polygons, using scanlines.

On each horizontal scanline the covered width is exact. Tasks merge their polygons' intervals before
the shuffle, so even an area covered by very many polygons shuffles little more than its outline.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
)

from galewire.functions.pieces import extract_edges
from galewire.functions.wkb import expand_runs, decode_wkb
from galewire.operators.overlay import planar_area, ring_edges, x_at
from galewire.operators.periods import before, so_far
from galewire.operators.sizing import checkpoint, measure, repartition_if_small
from galewire.operators.skew import broadcast_or_salted_join

# Fraction of an area represented by one scanline through its widest part.
_SCANLINE_FRACTION = 0.001
_SCANLINES_PER_JOB = 4096
_POLYGONS_PER_MERGE = 1000


def _merged_crossings(polygons: pa.RecordBatch) -> pa.RecordBatch:
    """Find where each job's scanlines enter (``cover`` 1) and leave (-1) the union of the polygons."""
    edges = extract_edges(decode_wkb(polygons["geometry"]))
    job, south, spacing, num_lines = (
        polygons[name].to_numpy()[edges.row]
        for name in ("job", "south", "spacing", "lines")
    )
    start, end = (
        np.clip(np.ceil((y - south) / spacing - 0.5), 0, num_lines).astype(int)
        for y in (edges.y1, edges.y2)
    )
    edge, offset = expand_runs(end - start)
    line = start[edge] + offset
    edge_fraction = (south[edge] + (line + 0.5) * spacing[edge] - edges.y1[edge]) / (
        edges.y2 - edges.y1
    )[edge]
    x = edges.x1[edge] + edge_fraction * (edges.x2 - edges.x1)[edge]

    order = np.lexsort((x, line, job[edge]))
    delta = np.diff((np.cumsum(edges.turn[edge[order]]) != 0).astype(int), prepend=0)
    boundary = order[delta != 0]
    return pa.record_batch(
        {
            "job": job[edge[boundary]],
            "line": line[boundary],
            "x": x[boundary],
            "cover": delta[delta != 0],
        }
    )


def _merge_covers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _POLYGONS_PER_MERGE):
            yield _merged_crossings(batch.slice(start, _POLYGONS_PER_MERGE))


def cover_crossings(polygons: DataFrame) -> DataFrame:
    """Intersect polygons with the ``lines`` scanlines of their ``job``, ``spacing`` apart starting from ``south``."""
    return polygons.sortWithinPartitions("job").mapInArrow(
        _merge_covers, "job long, line long, x double, cover long"
    )


def _outline_crossings(edges: DataFrame) -> DataFrame:
    """Find where each job's scanlines enter (``own`` 1) and leave (-1) its area."""
    start, end = (
        f"ceil(least(greatest((e.{y} - south) / spacing - 0.5D, 0), lines))"
        for y in ("y1", "y2")
    )
    spans = edges.selectExpr("*", f"{start} AS first", f"{end} - 1 AS last")
    crossings = spans.filter("first <= last").selectExpr(
        "*", "explode(sequence(first, last)) AS line"
    )
    return crossings.selectExpr(
        "job",
        "line",
        f"{x_at('e', 'south + (line + 0.5D) * spacing')} AS x",
        "-e.turn AS own",
    )


def occupied_bands(outlines: DataFrame, key: str) -> DataFrame:
    """Return the latitude bands that each area occupies, from ``south`` to ``north``, and its maximum ``width``.

    Sweeping north, the width jumps at edge endpoints and changes linearly with the edge slopes in between.
    """
    endpoints = outlines.filter("e.y1 < e.y2").selectExpr(
        key,
        "e.turn",
        "(e.x2 - e.x1) / (e.y2 - e.y1) AS slant",
        "stack(2, 1, e.x1, e.y1, -1, e.x2, e.y2) AS (step, x, y)",
    )
    deltas = {
        "opened": "step",
        "jump": "step * turn * x",
        "bend": "step * turn * slant",
    }
    events = endpoints.groupBy(key, "y").agg(
        *(expr(f"sum({delta}) AS {name}") for name, delta in deltas.items())
    )
    y_window = Window.partitionBy(key).orderBy("y")
    width_growth = F.sum("bend").over(before(y_window)) * (
        col("y") - lag("y").over(y_window)
    )
    opens_band = F.sum("opened").over(y_window) == col("opened")
    events = events.withColumns(
        {
            "change": col("jump") + coalesce(width_growth, lit(0)),
            "opens_band": opens_band,
        }
    )
    running_totals = {
        "width": F.sum("change").over(y_window),
        "band": count_if("opens_band").over(y_window),
    }
    extent = (
        F.min("y").alias("south"),
        F.max("y").alias("north"),
        F.max("width").alias("width"),
    )
    bands = events.withColumns(running_totals).groupBy(key, "band").agg(*extent)
    return bands.select(
        key,
        "south",
        "north",
        F.max("width").over(Window.partitionBy(key)).alias("width"),
    )


def _build_scanline_strips(outlines: DataFrame, key: str) -> DataFrame:
    """Space each area's scanlines to meet the error bound, and split them into strips that fit in one task."""
    areas = outlines.groupBy(key).agg(
        planar_area().alias("area"), expr("sum(abs(e.x2 - e.x1)) / 2 AS breadth")
    )
    bands = occupied_bands(outlines, key).join(areas.filter("area IS NOT NULL"), key)
    num_lines = f"greatest(ceil(least(width, breadth) * (north - south) / area / {_SCANLINE_FRACTION}D), 1)"
    with_spacing = bands.selectExpr(
        "*", f"{num_lines} AS band_lines", "(north - south) / band_lines AS spacing"
    )
    return with_spacing.selectExpr(
        "*", f"explode(sequence(0L, band_lines - 1, {_SCANLINES_PER_JOB}L)) AS skipped"
    ).selectExpr(
        key,
        "area",
        "spacing",
        "south + skipped * spacing AS south",
        f"least(band_lines - skipped, {_SCANLINES_PER_JOB}) AS lines",
    )


def coverage_fractions(
    areas: DataFrame, covers: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the number of ``covers`` and the covered ``share`` per area and group. The share is null for zero area.

    ``areas`` has a key and a geometry; ``covers`` has the same key, non-null ``group_cols`` and a geometry.
    """
    (key,) = areas.drop("geometry").columns
    outlines = checkpoint(ring_edges(repartition_if_small(areas, key)))
    counts = covers.groupBy(key, *group_cols).agg(count("*").alias("covers"))
    jobs = measure(
        counts.join(_build_scanline_strips(outlines, key), key, "left").withColumn(
            "job", monotonically_increasing_id()
        )
    )
    jobs_with_area = jobs.viewed_as(jobs.frame.filter("area IS NOT NULL"))

    merged = cover_crossings(
        broadcast_or_salted_join(
            repartition_if_small(covers, key), jobs_with_area, [key, *group_cols]
        )
    )
    crossings = (
        _outline_crossings(broadcast_or_salted_join(outlines, jobs_with_area, key))
        .unionByName(merged, True)
        .fillna(0)
    )
    x_window = so_far(Window.partitionBy("job", "line").orderBy("x"))
    depths = crossings.withColumns(
        {
            "in_area": F.sum("own").over(x_window),
            "in_cover": F.sum("cover").over(x_window),
        }
    )
    # Each covered interval adds its end x and subtracts its start x.
    endpoint_sign = (
        "int(in_area > own AND in_cover > cover) - int(in_area > 0 AND in_cover > 0)"
    )
    widths = depths.groupBy("job").agg(expr(f"sum(x * ({endpoint_sign})) AS covered"))
    share = expr(
        "least(greatest(sum(covered * spacing), 0), max(area)) / max(area) AS share"
    )
    return (
        jobs.frame.join(widths, "job", "left")
        .groupBy(key, *group_cols, "covers")
        .agg(share)
    )

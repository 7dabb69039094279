"""Cluster warnings into storms and tornado exposure into hotspots."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from galewire.operators.chains import overlap_groups
from galewire.operators.components import connected_components
from galewire.operators.distinct import distinct_pairs
from galewire.operators.sizing import checkpoint, measure, repartition_if_small
from galewire.operators.skew import broadcast_or_salted_join
from galewire.plans import scope
from galewire.sources.tables import Sources

HOTSPOT_CELLS_PER_DEGREE = 64
# A cell is hot if its exposure count is at least this multiple of the mean.
HOTSPOT_FACTOR = 2


def assign_storms(warnings: DataFrame) -> DataFrame:
    """Add ``storm_id``: the minimum id in each connected component of warnings that overlap in space and time."""
    periods = warnings.filter(scope.HAS_VALID_PERIOD).selectExpr(
        "warning_id AS node", "issued AS start", "expired AS end", "geometry"
    )
    storms = overlap_groups(periods).toDF("warning_id", "storm_id")
    return warnings.join(storms, "warning_id", "left").withColumn(
        "storm_id", coalesce("storm_id", "warning_id")
    )


def storm_outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the warnings into storms and count the assets exposed to each storm."""
    sources = Sources(spark, data_dir)
    warnings = checkpoint(
        scope.warnings(sources).select("warning_id", "issued", "expired", "geometry")
    )
    members = checkpoint(assign_storms(warnings))
    storm_stats = members.groupBy("storm_id").agg(
        count("*").alias("storm_warnings"), F.min("issued").alias("storm_start")
    )
    storm_stats = measure(
        storm_stats.withColumn("storm", monotonically_increasing_id())
    )
    pairs = scope.exposure_pairs(
        scope.assets(sources),
        repartition_if_small(
            broadcast_or_salted_join(members, storm_stats, "storm_id")
        ),
        "storm",
    )
    asset_counts = (
        distinct_pairs(pairs, "asset_id", "storm")
        .groupBy("storm")
        .agg(count("*").alias("storm_assets"))
    )
    storms = (
        storm_stats.frame.join(asset_counts, "storm", "left")
        .fillna({"storm_assets": 0})
        .drop("storm")
    )
    return broadcast_or_salted_join(
        members.select("warning_id", "storm_id"), storms, "storm_id"
    )


def exposure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of concentrated tornado exposure, to prioritize asset hardening."""
    sources = Sources(spark, data_dir)
    # Pack each cell into one integer, ordered by cell_x and then cell_y.
    x_stride, y_offset = 2**32, 2**31
    cell_id = f"floor({HOTSPOT_CELLS_PER_DEGREE} * x) * {x_stride} + floor({HOTSPOT_CELLS_PER_DEGREE} * y) + {y_offset}"
    located_assets = scope.with_first_vertex(scope.assets(sources))
    pairs = scope.exposure_pairs(
        located_assets, scope.warnings(sources).filter(scope.IS_TORNADO), "x", "y"
    )
    counts = pairs.groupBy(expr(cell_id).alias("node")).agg(
        count("*").alias("exposures")
    )
    cells = measure(counts, total=F.sum("exposures"))
    mean = Fraction(cells.figures["total"] or 0, max(cells.rows, 1))
    hot_cells = cells.frame.filter(col("exposures") >= math.ceil(HOTSPOT_FACTOR * mean))

    # Link each cell to itself, its northern neighbour and its neighbours in the next grid column.
    offsets = explode(
        array(
            *(
                lit(offset).cast("long")
                for offset in (0, 1, x_stride - 1, x_stride, x_stride + 1)
            )
        )
    )
    candidate_edges = hot_cells.select("node", offsets.alias("step")).selectExpr(
        "node AS src", "node + step AS dst"
    )
    edges = candidate_edges.join(hot_cells.selectExpr("node AS dst"), "dst", "semi")
    members = checkpoint(hot_cells.join(connected_components(edges), "node"))
    hotspots = members.groupBy("component").agg(
        count("*").alias("hotspot_cells"), F.sum("exposures").alias("hotspot_exposures")
    )

    def unpack_cell_id(column: str, prefix: str) -> list[str]:
        return [
            f"int(shiftright({column}, 32)) AS {prefix}_x",
            f"int(pmod({column}, {x_stride}) - {y_offset}) AS {prefix}_y",
        ]

    return broadcast_or_salted_join(members, hotspots, "component").selectExpr(
        *unpack_cell_id("node", "cell"),
        "exposures",
        *unpack_cell_id("component", "hotspot"),
        "hotspot_cells",
        "hotspot_exposures",
    )

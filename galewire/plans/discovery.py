"""Exploratory reports on the sources, for choosing a year, warning types and states to analyze."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from galewire.operators.sizing import repartition_if_small
from galewire.operators.spatial_join import (
    BOUNDARY_GRID,
    index_shapes,
    intersecting_pairs,
)
from galewire.plans import scope
from galewire.sources.tables import Sources

REPORT_ROWS = 50
SAMPLE_ROWS = 5

# The same reports in plain SQL, which the tests run on a second engine.
WARNING_INVENTORY_SQL = """
SELECT vtec_year, phenom, sig, count(*) AS warning_count FROM weather_warnings GROUP BY ALL
ORDER BY vtec_year DESC NULLS LAST, warning_count DESC, phenom NULLS FIRST, sig NULLS FIRST LIMIT 50
"""
DIVISION_LEVELS_SQL = """
SELECT subtype, admin_level, class, count(*) AS cnt FROM division_areas WHERE country = 'US' GROUP BY ALL
ORDER BY cnt DESC, subtype NULLS FIRST, admin_level NULLS FIRST, class NULLS FIRST LIMIT 50
"""
DIVISION_SAMPLE_SQL = """
SELECT id, names."primary" AS primary_name, country, region, subtype, admin_level, class, geometry
FROM division_areas WHERE country = 'US' ORDER BY id LIMIT 5
"""
REGION_LIST_SQL = """
SELECT names."primary" AS region_name, region, admin_level, class FROM division_areas
WHERE (country, subtype, admin_level, class) = ('US', 'region', 1, 'land') ORDER BY region_name NULLS FIRST
"""
LATEST_WARNING_SQL = """
SELECT product_id AS warning_id, issued, expired, tornadotag AS tornado_tag, damagetag AS damage_tag,
    is_emergency, geometry, count(*) OVER (PARTITION BY product_id) AS source_rows
FROM weather_warnings
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY updated_at DESC, geometry DESC, wfo DESC, vtec_year DESC, phenom DESC, sig DESC, issued DESC,
        expired DESC, windtag DESC, hailtag DESC, tornadotag DESC, damagetag DESC, is_emergency DESC
) = 1
"""
SELECTED_WARNINGS_SQL = """
SELECT * EXCLUDE (wfo, vtec_year, sig, updated_at) FROM weather_warnings
WHERE vtec_year = 2026 AND sig = 'W' AND phenom IN ('SV', 'TO')
"""
SELECTED_ASSETS_SQL = """
SELECT id AS asset_id, class AS asset_class, names."primary" AS asset_name, geometry FROM infrastructure
WHERE subtype = 'power' AND class IN ('power_tower', 'power_line', 'substation', 'generator')
"""


def warning_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 combinations of year, phenomenon and significance, newest year first."""
    groups = Sources(spark, data_dir)["weather_warnings"].groupBy(
        "vtec_year", "phenom", "sig"
    )
    counts = groups.agg(count("*").alias("warning_count"))
    return counts.orderBy(
        desc("vtec_year"), desc("warning_count"), "phenom", "sig"
    ).limit(REPORT_ROWS)


def division_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common types of US administrative area."""
    group_columns = ["subtype", "admin_level", "class"]
    areas = Sources(spark, data_dir)["division_areas"].filter("country = 'US'")
    return (
        areas.groupBy(*group_columns)
        .agg(count("*").alias("cnt"))
        .orderBy(desc("cnt"), *group_columns)
        .limit(REPORT_ROWS)
    )


def division_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five administrative areas with all their attributes."""
    areas = Sources(spark, data_dir)["division_areas"].filter("country = 'US'")
    named_areas = areas.withColumn("names", col("names.primary")).withColumnRenamed(
        "names", "primary_name"
    )
    return named_areas.orderBy("id").limit(SAMPLE_ROWS)


def region_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the states available to a run, sorted by name."""
    states = scope.select_states(Sources(spark, data_dir))
    return states.selectExpr(
        "names.primary AS region_name", "region", "admin_level", "class"
    ).orderBy("region_name")


def state_warning_counts(
    spark: SparkSession,
    data_dir: str,
    year: int = scope.YEAR,
    types: Sequence[str] = scope.WARNING_TYPES,
) -> DataFrame:
    """Rank the states by the number of intersecting warning rows. A cross-border warning counts in each state."""
    sources = Sources(spark, data_dir)
    warnings = scope.warning_rows(sources, year, types).selectExpr(
        "warning_type AS phenom", "geometry"
    )
    state_index = index_shapes(
        repartition_if_small(scope.states(sources).drop("state_id")), BOUNDARY_GRID
    )
    matches = intersecting_pairs(warnings, state_index, many_points=False)
    counts = matches.groupBy("state_name", "state_code", "phenom").agg(
        count("*").alias("warning_count")
    )
    return counts.orderBy(desc("warning_count"))


def latest_warning_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each product in the full archive, for looking up events by id."""
    archive = scope.as_warnings(Sources(spark, data_dir)["weather_warnings"])
    return scope.get_latest_versions(archive, count("*").alias("source_rows")).select(
        "warning_id",
        "issued",
        "expired",
        "tornado_tag",
        "damage_tag",
        "is_emergency",
        "geometry",
        "source_rows",
    )


def selected_warnings(
    spark: SparkSession,
    data_dir: str,
    year: int = scope.YEAR,
    types: Sequence[str] = scope.WARNING_TYPES,
) -> DataFrame:
    """Return the archive rows that a run uses as input, before any region filter."""
    warnings = scope.warning_rows(Sources(spark, data_dir), year, types)
    return scope.with_archive_names(
        warnings.drop("wfo", "vtec_year", "sig", "updated_at")
    )


def selected_assets(
    spark: SparkSession, data_dir: str, classes: Sequence[str] = scope.ASSET_CLASSES
) -> DataFrame:
    """Return the mapped features that a run uses as input, before any region filter."""
    return scope.assets(Sources(spark, data_dir), classes).select(
        "asset_id", "asset_class", "asset_name", "geometry"
    )

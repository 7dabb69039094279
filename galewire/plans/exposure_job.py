"""Batch job that writes a table of power assets exposed to severe-weather warnings in the selected states."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from galewire.operators.sizing import measure
from galewire.operators.spatial_join import (
    ShapeIndex,
    index_shapes,
    intersecting_pairs,
    spatial_semi_join,
)
from galewire.plans import scope
from galewire.plans.requests import RunRequest, parse_request
from galewire.session import run_concurrently
from galewire.sources.catalog import stage_table, read_table, new_working_table
from galewire.sources.tables import Sources, to_ddl_schema

log = logging.getLogger(__name__)

# Asset and warning columns included in each exposure row.
PAIR_COLUMNS = {
    "asset_id": "string",
    "asset_class": "string",
    "asset_name": "string",
    "asset_geometry": "binary",
    "warning_id": "string",
    "warning_type": "string",
    "issued": "timestamp",
    "expired": "timestamp",
    "wind_tag": "double",
    "hail_tag": "double",
    "tornado_tag": "string",
    "damage_tag": "string",
    "is_emergency": "boolean",
}
_STORED_NAMES = {"issued": "warning_issued", "expired": "warning_expired"}
PAIR_SCHEMA = to_ddl_schema(PAIR_COLUMNS)
EXPOSURE_SCHEMA = to_ddl_schema(
    {
        "analysis_regions": "string",
        "analysis_year": "int",
        "run_timestamp": "timestamp",
        **PAIR_COLUMNS,
    },
    _STORED_NAMES,
)

SCALE_RUNS = (scope.MIDWEST[:1], scope.MIDWEST[:5], scope.MIDWEST, scope.EAST_COAST)


@dataclass(frozen=True)
class RunSummary:
    """Record counts and per-phase durations in seconds for a job run."""

    output_table: str
    regions: int
    regional_warnings: int
    regional_assets: int
    exposures: int
    seconds: dict[str, float]


def to_exposure_rows(
    pairs_df: DataFrame,
    regions: Column | str,
    year: Column | int,
    run_timestamp: datetime | None = None,
) -> DataFrame:
    """Project asset-warning pairs to the exposure table schema, prepending the run metadata columns."""
    return pairs_df.select(
        lit(regions).alias("analysis_regions"),
        lit(year).alias("analysis_year"),
        lit(run_timestamp or datetime.now(timezone.utc)).alias("run_timestamp"),
        *PAIR_COLUMNS,
    ).withColumnsRenamed(_STORED_NAMES)


def get_warnings_in_regions(regions: ShapeIndex, warnings_df: DataFrame) -> DataFrame:
    """Filter to warning rows intersecting the regions, then keep the latest per product. Geometries are not clipped."""
    return scope.get_latest_versions(
        spatial_semi_join(warnings_df, regions, warnings_df.columns, many_points=False)
    )


def get_assets_in_regions(regions: ShapeIndex, assets_df: DataFrame) -> DataFrame:
    """Return the distinct assets that intersect the regions. Geometries are not clipped."""
    return spatial_semi_join(
        assets_df.select("asset_id", "asset_class", "asset_name", "geometry"),
        regions,
        "asset_id",
    )


def _observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")), observation


def write_exposure(
    sources: Sources, request: RunRequest, run_timestamp: datetime | None = None
) -> RunSummary:
    """Filter warnings and assets to the requested regions, join them and overwrite the output table.

    The ``join`` phase writes pairs directly to staging files. The ``write`` phase publishes them only once complete.
    """
    started_at = time.perf_counter()
    region_index, warnings_df, assets_df = scope.load_run_inputs(
        sources,
        request.regions,
        request.analysis_year,
        request.warning_types,
        request.asset_classes,
    )
    regional_warnings_df, warning_count = _observe_row_count(
        get_warnings_in_regions(region_index, warnings_df)
    )
    warning_index, measured_assets = run_concurrently(
        sources.spark,
        lambda: index_shapes(
            scope.select_with_geometry(regional_warnings_df, PAIR_COLUMNS)
        ),
        lambda: measure(get_assets_in_regions(region_index, assets_df)),
    )
    filtered_at = time.perf_counter()

    regional_assets_df = measured_assets.frame.withColumn(
        "asset_geometry", col("geometry")
    )
    pairs_df = intersecting_pairs(
        regional_assets_df, warning_index, "asset_id", unique=True
    )
    exposure_df, pair_count = _observe_row_count(
        to_exposure_rows(
            pairs_df, ",".join(request.regions), request.analysis_year, run_timestamp
        )
    )
    publish = stage_table(exposure_df, request.output_table)
    joined_at = time.perf_counter()
    publish()
    durations = {
        "filter": filtered_at - started_at,
        "join": joined_at - filtered_at,
        "write": time.perf_counter() - joined_at,
    }
    counts = (
        len(request.regions),
        warning_count.get["rows"],
        measured_assets.rows,
        pair_count.get["rows"],
    )
    return RunSummary(request.output_table, *counts, durations)


def run_exposure_job(
    sources: Sources,
    regions: str,
    year: int | str | None = None,
    warning_types: str | None = None,
    asset_classes: str | None = None,
    output_table: str | None = None,
) -> RunSummary:
    """Job entry point: validate the arguments and write the exposure table. Lists are comma-separated strings."""
    started_at = time.perf_counter()
    request = parse_request(
        sources, regions, year, warning_types, asset_classes, output_table
    )
    validated_at = time.perf_counter()
    summary = write_exposure(sources, request)
    durations = {
        "validate": validated_at - started_at,
        **summary.seconds,
        "total": time.perf_counter() - started_at,
    }
    summary = replace(
        summary,
        seconds={phase: round(elapsed, 3) for phase, elapsed in durations.items()},
    )
    log.info("%s", summary)
    return summary


def materialize_exposure(
    sources: Sources, regions: Sequence[str] = scope.MIDWEST
) -> DataFrame:
    """Write an exposure table with default settings, skipping unknown states, and read it back by name."""
    if unmatched := scope.find_unmatched_codes(sources, regions):
        log.warning(
            "These codes don't match exactly one state, but as many as shown: %s",
            unmatched,
        )
    request = RunRequest(
        regions, output_table=new_working_table(sources.spark, "exposure")
    )
    return read_table(sources.spark, write_exposure(sources, request).output_table)


def exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job for the ten Midwest states and return the exposure table."""
    table = new_working_table(spark, "exposure")
    run_exposure_job(
        Sources(spark, data_dir), ",".join(scope.MIDWEST), output_table=table
    )
    return read_table(spark, table)


def exposure_scale_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job for 1, 5, 10 and 15 states, overwriting the same table, and summarize each run."""
    sources = Sources(spark, data_dir)
    table = new_working_table(spark, "exposure")
    metrics = []
    for regions in SCALE_RUNS:
        run = run_exposure_job(sources, ",".join(regions), output_table=table)
        stored_rows = read_table(spark, table).count()
        metrics.append(
            (
                run.regions,
                run.regional_warnings,
                run.regional_assets,
                run.exposures,
                stored_rows,
            )
        )
    schema = "regions int, regional_warnings bigint, regional_assets bigint, exposures bigint, stored_rows bigint"
    return spark.createDataFrame(metrics, schema)


def regional_warnings(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = scope.EAST_COAST
) -> DataFrame:
    """Return the warnings that intersect the given states, one row per product."""
    sources = Sources(spark, data_dir)
    region_index = scope.build_state_index(sources, regions)
    warnings_df = scope.select_warnings(
        sources.around("weather_warnings", region_index.extent)
    )
    return scope.with_archive_names(
        scope.select_with_geometry(
            get_warnings_in_regions(region_index, warnings_df), PAIR_COLUMNS
        )
    )


def regional_assets(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = scope.MIDWEST
) -> DataFrame:
    """Return the distinct power assets that intersect the given states."""
    sources = Sources(spark, data_dir)
    region_index = scope.build_state_index(sources, regions)
    return get_assets_in_regions(
        region_index,
        scope.select_assets(sources.around("infrastructure", region_index.extent)),
    )

"""Single-event queries and exports that read a stored exposure table instead of recomputing the join."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    substring_index,
)

from galewire.functions.geometry import describe
from galewire.functions.times import format_utc
from galewire.operators.sizing import checkpoint, measure
from galewire.operators.skew import broadcast_or_salted_join
from galewire.plans import scope
from galewire.plans.exposure_job import materialize_exposure
from galewire.plans.scope import GRID_CLASSES, IS_OBSERVED_TORNADO
from galewire.session import new_working_folder
from galewire.sources import geojson
from galewire.sources.tables import Sources

log = logging.getLogger(__name__)

# File names and GeoJSON Feature property schemas for an event export.
WARNING_FILE = "warning.geojson"
ASSET_FILE = "grid_assets.geojson"
WARNING_PROPERTIES = {
    "warning_id": "string",
    "issued": "string",
    "expired": "string",
    "tornado_tag": "string",
    "damage_tag": "string",
    "is_emergency": "boolean",
}
ASSET_PROPERTIES = {
    "asset_id": "string",
    "asset_class": "string",
    "asset_name": "string",
}


@dataclass(frozen=True)
class EventExport:
    warning_id: str | None
    assets_per_class: dict[str, int]
    features_per_file: dict[str, int]
    bytes_per_file: dict[str, int]


def to_warning_features(warnings_df: DataFrame) -> DataFrame:
    """Convert warnings to GeoJSON Features, formatting timestamps as UTC strings."""
    timestamp_cols = {name: format_utc(name) for name in ("issued", "expired")}
    return geojson.to_features(
        warnings_df.withColumns(timestamp_cols), list(WARNING_PROPERTIES)
    )


def _filter_grid_assets(exposure_df: DataFrame) -> DataFrame:
    return exposure_df.filter(col("asset_class").isin(*GRID_CLASSES))


def _get_distinct_assets(exposure_df: DataFrame) -> DataFrame:
    return exposure_df.select(*ASSET_PROPERTIES, "asset_geometry").distinct()


def count_by_asset_class(df: DataFrame, count_col: str = "count") -> DataFrame:
    """Count rows per asset class."""
    return df.groupBy("asset_class").agg(count("*").alias(count_col))


def get_observed_tornado_assets(exposure_df: DataFrame) -> DataFrame:
    """Return the distinct assets of any class exposed to an observed tornado."""
    return _get_distinct_assets(exposure_df.filter(IS_OBSERVED_TORNADO))


def build_event_cards(exposure_df: DataFrame) -> DataFrame:
    """Build one summary row per warning that intersects grid assets, aggregating across its versions."""
    per_asset_df = (
        _filter_grid_assets(exposure_df)
        .groupBy("warning_id", "asset_id", "asset_class")
        .agg(
            F.min("warning_issued").alias("issued"),
            F.max("warning_expired").alias("expired"),
            F.max("is_emergency").alias("is_emergency"),
        )
    )
    return per_asset_df.groupBy("warning_id").agg(
        F.min("issued").alias("issued"),
        F.max("expired").alias("expired"),
        F.max("is_emergency").alias("is_emergency"),
        count("*").alias("grid_assets"),
        scope.count_where("asset_class = 'power_line'", "power_lines"),
        scope.count_where("asset_class = 'substation'", "substations"),
    )


def find_worst_tornado_id(exposure_df: DataFrame) -> str | None:
    """Return the warning ID of the observed tornado with the most exposed grid assets."""
    cards_df = build_event_cards(exposure_df.filter(IS_OBSERVED_TORNADO))
    top_row = (
        cards_df.orderBy(desc("grid_assets"), "warning_id").select("warning_id").first()
    )
    return top_row and top_row.warning_id


def get_event_assets(exposure_df: DataFrame, warning_id: str | None) -> DataFrame:
    """Return the distinct grid assets exposed to the given warning."""
    exposed_df = _filter_grid_assets(exposure_df).filter(
        col("warning_id") == lit(warning_id)
    )
    return _get_distinct_assets(exposed_df).withColumnRenamed(
        "asset_geometry", "geometry"
    )


def get_event_polygon(archive_df: DataFrame, warning_id: str | None) -> DataFrame:
    """Return a warning's latest version from the full archive, as the exposure table has no warning geometry."""
    versions_df = scope.as_warnings(
        archive_df.filter(col("product_id") == lit(warning_id))
    )
    return scope.get_latest_versions(versions_df).select(
        *WARNING_PROPERTIES, "geometry"
    )


def export_event(
    exposure_df: DataFrame,
    archive_df: DataFrame,
    output_dir: str,
    warning_id: str | None = None,
) -> EventExport:
    """Write the map explorer's warning and asset GeoJSON files, defaulting to the worst tornado."""
    warning_id = (
        find_worst_tornado_id(exposure_df) if warning_id is None else warning_id
    )
    class_counts = {name: count_if(col("asset_class") == name) for name in GRID_CLASSES}
    asset_features_df = geojson.to_features(
        get_event_assets(exposure_df, warning_id),
        list(ASSET_PROPERTIES),
        ["asset_class"],
    )
    outputs = {
        WARNING_FILE: measure(
            to_warning_features(get_event_polygon(archive_df, warning_id))
        ),
        ASSET_FILE: measure(asset_features_df, **class_counts),
    }
    sizes = {
        name: geojson.write_collection_file(features.frame, output_dir, name)
        for name, features in outputs.items()
    }
    report = EventExport(
        warning_id,
        outputs[ASSET_FILE].figures,
        {name: outputs[name].rows for name in outputs},
        sizes,
    )
    log.info("%s", report)
    return report


def event_export(
    spark: SparkSession, data_dir: str, warning_id: str | None = None
) -> DataFrame:
    """Export one event from the Midwest run (the worst tornado by default) and return the written Features."""
    sources = Sources(spark, data_dir)
    output_dir = new_working_folder(spark, "event")
    export_event(
        materialize_exposure(sources),
        sources["weather_warnings"],
        output_dir,
        warning_id,
    )
    features_df = geojson.explode_features(
        geojson.parse_collections(geojson.read_documents(spark, output_dir))
    )
    return geojson.parse_features(
        features_df, {"warning_id": "string", "asset_id": "string"}
    ).select(
        substring_index("file_path", "/", -1).alias("file_name"),
        coalesce("warning_id", "asset_id").alias("feature_id"),
        "geometry_type",
        describe("geometry")["vertex_count"].alias("vertex_count"),
        "feature",
    )


def event_grid_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the power lines and substations exposed to the worst tornado in the Midwest run."""
    exposure_df = materialize_exposure(Sources(spark, data_dir))
    return get_event_assets(exposure_df, find_worst_tornado_id(exposure_df))


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explorer's event cards for the Midwest run: timestamps, emergency flag and grid asset counts."""
    return build_event_cards(materialize_exposure(Sources(spark, data_dir)))


def observed_assets_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Midwest assets exposed to an observed tornado, each with the exposed count for its class."""
    exposed_df = checkpoint(
        get_observed_tornado_assets(materialize_exposure(Sources(spark, data_dir)))
    )
    return broadcast_or_salted_join(
        exposed_df, count_by_asset_class(exposed_df, "class_assets"), "asset_class"
    )

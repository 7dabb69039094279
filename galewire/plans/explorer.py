"""Parse event folders of GeoJSON files into typed rows and map layers for the map explorer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    min_by,
    nullif,
    size,
    substring_index,
)

from galewire.functions.geometry import describe
from galewire.functions.pieces import BOUNDS
from galewire.functions.times import parse_utc
from galewire.operators.sizing import measure, repartition_if_small
from galewire.operators.skew import broadcast_or_salted_join
from galewire.plans.events import (
    ASSET_FILE,
    ASSET_PROPERTIES,
    WARNING_FILE,
    WARNING_PROPERTIES,
)
from galewire.session import new_working_folder
from galewire.sources import geojson
from galewire.sources.tables import Sources

# Display placeholders for a missing name and a missing ID.
NO_NAME, NO_ID = "Unnamed asset", "\N{EM DASH}"
# Repartition Features before decoding if any file contains more than this many.
_FEATURES_PER_TASK = 10_000


def _name_or_placeholder(col_name: str, placeholder: str) -> Column:
    return coalesce(nullif(col_name, lit("")), lit(placeholder))


def with_map_layer(features_df: DataFrame) -> DataFrame:
    """Add a map ``layer`` based on asset class and ``geometry_type``, dropping rows that match no layer."""
    layer = expr("""CASE
        WHEN asset_class = 'power_line' THEN 'power-lines'
        WHEN asset_class = 'substation' AND geometry_type IN ('Polygon', 'MultiPolygon') THEN 'substation-fill'
        WHEN asset_class = 'substation' AND geometry_type IN ('Point', 'MultiPoint') THEN 'substation-points'
    END""")
    return features_df.withColumn("layer", layer).filter("layer IS NOT NULL")


def with_asset_details(features_df: DataFrame) -> DataFrame:
    """Add the columns shown when a grid asset is clicked: ``asset_type``, ``display_name`` and ``display_id``."""
    return features_df.withColumns(
        {
            "asset_type": expr(
                "if(asset_class = 'power_line', 'Power Line', 'Substation')"
            ),
            "display_name": _name_or_placeholder("asset_name", NO_NAME),
            "display_id": _name_or_placeholder("asset_id", NO_ID),
        }
    )


def _extract_features(files_df: DataFrame, file_name: str) -> DataFrame:
    matching_df = repartition_if_small(
        files_df.filter(substring_index("file_path", "/", -1) == file_name), "file_id"
    )
    with_folder_df = matching_df.withColumn(
        "folder", expr(f"left(file_path, length(file_path) - {len(file_name)})")
    )
    return geojson.explode_features(geojson.parse_collections(with_folder_df))


def prepare_layers(files_df: DataFrame) -> DataFrame:
    """Return the renderable assets in each event folder, joined to that folder's warning ID."""
    first_warnings_df = _extract_features(files_df, WARNING_FILE).filter(
        "feature_index = 0"
    )
    by_folder = geojson.parse_features(
        first_warnings_df, {"warning_id": "string"}
    ).groupBy("folder")
    events_df = by_folder.agg(min_by("warning_id", "file_id").alias("warning_id"))
    assets_df = with_asset_details(
        with_map_layer(
            geojson.parse_features(
                _extract_features(files_df, ASSET_FILE), ASSET_PROPERTIES
            )
        )
    )
    return broadcast_or_salted_join(assets_df, events_df, "folder", "left").select(
        "file_id",
        "feature_index",
        _name_or_placeholder("warning_id", NO_ID).alias("warning_id"),
        "layer",
        "asset_type",
        "display_name",
        "display_id",
    )


def load_features(files_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse Features from valid files into typed rows with WKB, and record invalid files at ``quarantine_path``."""
    collections = measure(
        geojson.parse_collections(repartition_if_small(files_df, "file_path")),
        most=F.max(size("features")),
    )
    invalid_df = (
        collections.frame.filter("fault IS NOT NULL")
        .drop("features")
        .withColumnRenamed("fault", "reason")
    )
    invalid_df.write.parquet(quarantine_path, "overwrite")
    raw_features_df = geojson.explode_features(collections.frame)
    if (collections.figures["most"] or 0) > _FEATURES_PER_TASK:
        raw_features_df = raw_features_df.repartition("file_path", "feature_index")
    features_df = geojson.parse_features(
        raw_features_df, ASSET_PROPERTIES | WARNING_PROPERTIES
    )
    return features_df.drop("feature").withColumns(
        {name: parse_utc(col(name)) for name in ("issued", "expired")}
    )


def explorer_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explorer's map layers and asset details for all event folders."""
    return prepare_layers(Sources(spark, data_dir)["geojson_files"])


def geojson_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Feature from valid files with its properties, geometry type, vertex count and bounding box."""
    features_df = load_features(
        Sources(spark, data_dir)["geojson_files"],
        new_working_folder(spark, "broken_files"),
    )
    return features_df.withColumn("shape", describe("geometry")).select(
        "file_id",
        "feature_index",
        "geometry_type",
        *(f"shape.{name}" for name in ("vertex_count", *BOUNDS)),
        *ASSET_PROPERTIES,
        *WARNING_PROPERTIES,
    )

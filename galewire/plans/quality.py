"""Source data quality checks: invalid geometries, invalid warnings and exposures lost to deduplication."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, year

from galewire.functions.geometry import describe, is_null_or_empty, sql_type_name
from galewire.functions.pieces import BOUNDS
from galewire.functions.times import utc_date
from galewire.operators.sizing import checkpoint, repartition_if_small
from galewire.operators.skew import broadcast_or_salted_join
from galewire.plans import scope
from galewire.session import run_concurrently, new_working_folder
from galewire.sources.tables import COLUMNS, Sources, to_ddl_schema

# Record ID column for each spatial source table.
RECORD_IDS = {
    "division_areas": "id",
    "weather_warnings": "product_id",
    "infrastructure": "id",
}

_STATUS = """CASE
    WHEN geometry IS NULL THEN 'missing'
    WHEN shape.type IS NULL THEN 'unreadable'
    WHEN shape.vertex_count = 0 THEN 'empty'
    WHEN shape.xmin < -180 OR shape.xmax > 180 OR shape.ymin < -90 OR shape.ymax > 90 THEN 'out_of_range'
    ELSE 'ok'
END"""
_FINDING_COLUMNS = {
    "status": "string",
    "geometry_type": "string",
    "vertex_count": "int",
    **dict.fromkeys(BOUNDS, "double"),
}


def ingest_source(sources: Sources, table: str, folder: str) -> DataFrame:
    """Validate a source table's geometries, overwrite ``folder/TABLE`` with the result, and read it back.

    Valid rows go to the ``outcome=usable`` partition with their type and bounds. Invalid rows go to
    ``outcome=quarantine`` with their raw bytes and the reason in ``status``. Both are written in one pass.
    """
    described_df = sources[table].withColumn("shape", describe("geometry"))
    validated_df = described_df.select(
        *COLUMNS[table],
        expr(_STATUS).alias("status"),
        sql_type_name(col("shape")).alias("geometry_type"),
        *(f"shape.{name}" for name in ("vertex_count", *BOUNDS)),
    )
    output_df = validated_df.withColumn(
        "outcome", expr("if(status = 'ok', 'usable', 'quarantine')")
    )
    output_df.write.option("partitionOverwriteMode", "static").parquet(
        f"{folder}/{table}", "overwrite", "outcome"
    )
    schema = to_ddl_schema({**COLUMNS[table], **_FINDING_COLUMNS, "outcome": "string"})
    return sources.spark.read.schema(schema).parquet(f"{folder}/{table}")


def source_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the three spatial sources and return the geometry validation result for every row."""
    sources, folder = Sources(spark, data_dir), folder or new_working_folder(
        spark, "ingest"
    )
    ingested_dfs = run_concurrently(
        spark, *(partial(ingest_source, sources, table, folder) for table in RECORD_IDS)
    )
    reports = (
        df.selectExpr(
            f"'{table}' AS source_table", f"{id_col} AS record_id", *_FINDING_COLUMNS
        )
        for df, (table, id_col) in zip(ingested_dfs, RECORD_IDS.items())
    )
    return reduce(DataFrame.union, reports)


def warning_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues that distort exposure results, by issuing office and year."""
    archive = Sources(spark, data_dir)["weather_warnings"]
    quality_checks = {
        "shapeless_rows": is_null_or_empty("geometry"),
        "never_in_force": ~expr(scope.HAS_VALID_PERIOD).eqNullSafe(True),
        "other_year": year(utc_date("issued")) != col("vtec_year"),
        "uncoded_rows": expr("coalesce(phenom, '') = '' OR coalesce(sig, '') = ''"),
        "untagged_tornadoes": expr(
            "phenom = 'TO' AND sig = 'W' AND coalesce(tornadotag, '') = ''"
        ),
    }
    distinct_rows = (
        archive.groupBy(*archive.columns)
        .agg(count("*").alias("copies"))
        .withColumns(quality_checks)
    )
    return distinct_rows.groupBy("wfo", "vtec_year").agg(
        F.sum("copies").alias("source_rows"),
        count_distinct("product_id").alias("products"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        *(expr(f"sum(if({check}, copies, 0)) AS {check}") for check in quality_checks),
    )


def product_dedup_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """For products with multiple polygons, count the exposed assets lost by keeping only the latest version."""
    sources = Sources(spark, data_dir)
    warnings_df = scope.warning_rows(sources)
    geometries = checkpoint(
        warnings_df.groupBy("warning_id", "geometry").agg(
            F.max("updated_at").alias("updated_at")
        )
    )
    products = scope.get_latest_versions(
        geometries, count("geometry").alias("polygons")
    ).filter("polygons > 1")
    products = checkpoint(
        products.selectExpr("warning_id", "polygons", "geometry AS latest_geometry")
    )
    is_latest = expr("geometry <=> latest_geometry")
    versions = repartition_if_small(
        broadcast_or_salted_join(geometries, products, "warning_id").withColumn(
            "is_latest", is_latest
        )
    )
    pairs = scope.exposure_pairs(
        scope.assets(sources), versions, "warning_id", "is_latest"
    )
    counts = (
        pairs.groupBy("warning_id", "asset_id")
        .agg(F.max("is_latest").alias("is_latest"))
        .groupBy("warning_id")
        .agg(
            count("*").alias("assets_any"),
            scope.count_where("is_latest", "assets_latest"),
        )
    )
    product_counts = (
        products.drop("latest_geometry").join(counts, "warning_id", "left").fillna(0)
    )
    return product_counts.withColumn("assets_lost", expr("assets_any - assets_latest"))

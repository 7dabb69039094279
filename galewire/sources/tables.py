"""Source table schemas and readers for catalog tables and Parquet files."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from galewire.functions.pieces import BOUNDS, Box

_FEATURE_COLUMNS = {
    "subtype": "string",
    "class": "string",
    "names": "struct<primary:string>",
    "operator_id": "bigint",
    "geometry": "binary",
}

COLUMNS: dict[str, dict[str, str]] = {
    "infrastructure": {"id": "string", **_FEATURE_COLUMNS},
    "weather_warnings": {
        "product_id": "string",
        "wfo": "string",
        "vtec_year": "int",
        "phenom": "string",
        "sig": "string",
        "issued": "timestamp",
        "expired": "timestamp",
        "updated_at": "timestamp",
        "windtag": "double",
        "hailtag": "double",
        "tornadotag": "string",
        "damagetag": "string",
        "is_emergency": "boolean",
        "geometry": "binary",
    },
    "division_areas": {
        "id": "string",
        "names": "struct<primary:string>",
        "country": "string",
        "region": "string",
        "subtype": "string",
        "admin_level": "int",
        "class": "string",
        "geometry": "binary",
    },
    "infrastructure_changes": {
        "change_id": "bigint",
        "id": "string",
        "change_type": "string",
        "changed_at": "timestamp",
        **_FEATURE_COLUMNS,
    },
    "asset_criticality": {
        "rating_id": "bigint",
        "asset_id": "string",
        "valid_from": "timestamp",
        "tier": "int",
        "customers_served": "bigint",
    },
    "outage_reports": {
        "outage_id": "bigint",
        "asset_id": "string",
        "started_at": "timestamp",
        "restored_at": "timestamp",
        "customers_out": "bigint",
        "cause": "string",
    },
    "geojson_files": {
        "file_id": "bigint",
        "file_path": "string",
        "content_text": "string",
    },
    "run_requests": {
        "request_id": "bigint",
        "regions": "string",
        "analysis_year": "string",
        "warning_types": "string",
        "asset_classes": "string",
        "output_table": "string",
    },
}

# Public map extracts and warning archives often lack these columns. If missing, they are read as null.
OPTIONAL_COLUMNS = {"operator_id", "wfo", "updated_at"}


def to_ddl_schema(
    columns: Mapping[str, str], aliases: Mapping[str, str] | None = None
) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(
        f"{(aliases or {}).get(name, name)} {dtype}" for name, dtype in columns.items()
    )


def _build_cast_expr(name: str, target_type: str, source_type: str | None) -> str:
    if source_type == target_type:
        return name
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    if name == "names":
        return "CASE WHEN names IS NOT NULL THEN named_struct('primary', names.primary) END"
    if source_type == "timestamp_ntz":
        return f"timestamp(concat(string({name}), 'Z'))"
    return f"CAST({name} AS {target_type})"


def _open(spark: SparkSession, location: str) -> DataFrame:
    return (
        spark.read.parquet(location)
        if re.search(r"[/\\]|\.parquet$", location)
        else spark.table(location)
    )


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    if missing := [
        name
        for name in COLUMNS[table]
        if name not in source_types and name not in OPTIONAL_COLUMNS
    ]:
        raise ValueError(
            f"The source {table} lacks the required columns: {', '.join(missing)}"
        )
    return df.selectExpr(
        *(
            f"{_build_cast_expr(name, dtype, source_types.get(name))} AS {name}"
            for name, dtype in COLUMNS[table].items()
        )
    )


def _find_bounds_prefix(df: DataFrame) -> str | None:
    """Return the bounding box column prefix: "bbox." for a GeoParquet struct, "" if top-level, or None if absent."""
    bbox_type = df.schema["bbox"].dataType if "bbox" in df.columns else None
    if isinstance(bbox_type, StructType) and set(BOUNDS) <= set(bbox_type.names):
        return "bbox."
    return "" if set(BOUNDS) <= set(df.columns) else None


class Sources:
    """Resolves a run's source tables to ``NAME.parquet`` in ``data_dir``, unless overridden in ``locations``.

    A location is a Parquet path if it contains a slash or ends in ``.parquet``, and a table name otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        default_locations = (
            {table: f"{data_dir}/{table}.parquet" for table in COLUMNS}
            if data_dir
            else {}
        )
        self._locations = {**default_locations, **(locations or {})}
        self._opened: dict[str, DataFrame] = {}

    def _stored(self, table: str) -> DataFrame:
        if table not in self._locations:
            raise ValueError(f"No location was given for the source table {table}.")
        if table not in self._opened:
            self._opened[table] = _open(self.spark, self._locations[table])
        return self._opened[table]

    def __getitem__(self, table: str) -> DataFrame:
        """Read a source conformed to its declared schema, ignoring column case. Naive timestamps are treated as UTC."""
        return _conform_to_schema(self._stored(table), table)

    def around(self, table: str, extent: Box | None) -> DataFrame:
        """Read at least the rows that intersect ``extent``, pushing down a filter if the source has bounding boxes."""
        source_df = self._stored(table)
        if extent and (prefix := _find_bounds_prefix(source_df)) is not None:
            xmin, ymin, xmax, ymax = (col(prefix + bound) for bound in BOUNDS)
            west, south, east, north = extent
            source_df = source_df.filter(
                xmin.isNull()
                | (xmax >= west) & (ymax >= south) & (xmin <= east) & (ymin <= north)
            )
        return _conform_to_schema(source_df, table)

"""Read and write catalog tables identified as ``catalog.database.table``."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from galewire.operators.sizing import checkpoint, quoted
from galewire.session import make_unique_name, new_working_folder
from galewire.sources.files import REPEATED_VALUES_WRITE_OPTIONS

SESSION_CATALOG = "spark_catalog"
TABLE_NAME_PATTERN = r"[^.]+\.[^.]+\.[^.]+"


def split_table_name(table: str) -> list[str]:
    if not re.fullmatch(TABLE_NAME_PATTERN, table):
        raise ValueError(f"{table!r} is not a name of the form catalog.database.table")
    return table.split(".")


def _quote_identifier(parts: list[str]) -> str:
    return ".".join(map(quoted, parts))


def _set_table_location(
    spark: SparkSession, table: str, folder: str, schema: StructType
) -> None:
    """Point a session catalog table at ``folder``. This is atomic unless its schema or storage layout changes."""
    if spark.catalog.tableExists(table):
        metadata = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
        }
        has_flat_layout = (
            not {"# Partition Information", "Num Buckets"} & metadata.keys()
        )
        schema_matches = (
            spark.table(table).schema.simpleString() == schema.simpleString()
        )
        if (
            has_flat_layout
            and schema_matches
            and (metadata.get("Type"), metadata.get("Provider"))
            == ("EXTERNAL", "parquet")
        ):
            spark.sql(f"ALTER TABLE {table} SET LOCATION {{folder}}", folder=folder)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, folder, "parquet", schema.toNullable())


def stage_table(df: DataFrame, table: str) -> Callable[[], None]:
    """Materialize ``df`` without modifying ``table``, and return a callback that creates or replaces the table.

    In the session catalog, each version is written to its own folder and published by updating the table
    location. Old versions are retained so in-flight reads can finish. Catalog plugins use their own
    replace semantics. The database is created if it does not exist.
    """
    spark = df.sparkSession
    catalog, _, name = parts = split_table_name(table)
    database = _quote_identifier(parts[:2])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if catalog != SESSION_CATALOG:
        return checkpoint(df).writeTo(_quote_identifier(parts)).createOrReplace
    folder = f"{spark.catalog.getDatabase(database).locationUri}/{name.lower()}.versions/{make_unique_name('version')}"
    df.write.options(**REPEATED_VALUES_WRITE_OPTIONS).parquet(folder)
    return partial(
        _set_table_location, spark, _quote_identifier(parts), folder, df.schema
    )


def replace_table(df: DataFrame, table: str) -> None:
    """Create or replace a table. If computing ``df`` fails, the existing data remains readable."""
    publish = stage_table(df, table)
    publish()


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(_quote_identifier(split_table_name(table)))


def check_write_path(spark: SparkSession, table: str) -> None:
    """Round-trip a two-row test table alongside ``table`` to fail fast on a misconfigured catalog."""
    test_table = f"{table}_write_test"
    replace_table(spark.range(2, numPartitions=1), test_table)
    if sorted(row.id for row in read_table(spark, test_table).take(3)) != [0, 1]:
        raise RuntimeError(
            f"The test table {test_table} did not return the rows written to it."
        )


def new_working_table(spark: SparkSession, name: str) -> str:
    """Create a new database under the shared folder and return a fully qualified table name in it."""
    folder = new_working_folder(spark, "severe_weather")
    database = f"{SESSION_CATALOG}.{folder.rsplit('/', 1)[1]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION {{folder}}", folder=folder)
    return f"{database}.{name}"

"""Table reading and column helpers shared by the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def prepare_text_for_udf(column: str) -> Column:
    """Sanitize a text column for a Python UDF, and cap the session's Arrow batch bytes unless already configured.

    A batch of 10,000 documents would cost each executor several hundred megabytes of off-heap memory.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, 2**22)
    return sanitize_text(column)


def wrap_row(rows: DataFrame, *temp_columns: Column | str) -> DataFrame:
    """Nest the input columns in the struct ``row`` to avoid name collisions with temporary columns."""
    return rows.select(struct("*").alias("row"), *temp_columns)


def unwrap_row(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the struct ``row``. Each result column is appended, or replaces the column of the same name."""
    row = col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return rows.select(row.alias("row")).select("row.*")


def vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

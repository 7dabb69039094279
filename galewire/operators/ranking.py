"""Assign row numbers within each group without requiring a group to fit in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from galewire.operators.sizing import checkpoint
from galewire.operators.skew import broadcast_or_salted_join


def with_group_row_number(
    frame: DataFrame, group_col: str, order_by: list[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number within each value of ``group_col``; nulls form their own group.

    Rows are range-partitioned evenly and sorted, so a large group spans many tasks. Each partition's
    slice of a group is then offset by that group's row count in earlier partitions. ``order_by`` should
    leave no ties.
    """
    partitioned = frame.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    slice_key = struct(
        col(group_col).alias("group"), spark_partition_id().alias("range")
    )
    indexed = checkpoint(
        partitioned.withColumns(
            {"_stretch": slice_key, "_place": monotonically_increasing_id()}
        )
    )
    slice_stats = indexed.groupBy("_stretch").agg(
        count("*").alias("rows"), F.max("_place").alias("last_place")
    )
    last_row_number = F.sum("rows").over(
        Window.partitionBy("_stretch.group").orderBy("_stretch.range")
    )
    offsets = slice_stats.select(
        "_stretch", (last_row_number - col("last_place")).alias("_shift")
    )
    return broadcast_or_salted_join(indexed, offsets, "_stretch").selectExpr(
        *frame.columns, f"_place + _shift AS {output_col}"
    )

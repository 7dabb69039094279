"""Deterministic deduplication to one complete row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties on the other columns; nulls sort lowest.

    Uses an aggregation rather than a window, so that skewed keys are partially aggregated before the
    shuffle and streaming is supported. ``extra_aggs`` are additional aggregates over each key's rows.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreakers)).alias("_best"), *extra_aggs
    )
    output_columns = [name if name in keys else f"_best.{name}" for name in df.columns]
    return max_rows.select(*output_columns, *max_rows.columns[len(keys) + 1 :])

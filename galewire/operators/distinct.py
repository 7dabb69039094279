"""Deduplicate key-value pairs from joins that produce many consecutive matches per key."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, collect_list, explode, flatten


def distinct_pairs(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return the distinct combinations of two columns, excluding those whose ``value`` is null.

    Values are shuffled as one array per key and batch, instead of one row per pair. This avoids repeating long
    keys and holding a hash table of all pairs in each task. All values for a key must fit in a single row.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = (
                pa.table(batch)
                .group_by("key", use_threads=False)
                .aggregate([("value", "distinct")])
            )
            yield from grouped.select(["key", "value_distinct"]).rename_columns(
                ["key", "values"]
            ).to_batches()

    dtypes = dict(df.dtypes)
    schema = f"key {dtypes[key]}, values array<{dtypes[value]}>"
    partials = (
        df.select(key, value).toDF("key", "value").mapInArrow(pre_aggregate, schema)
    )
    merged = (
        partials.repartition("key")
        .groupBy("key")
        .agg(flatten(collect_list("values")).alias("values"))
    )
    return merged.select("key", explode(array_distinct("values"))).toDF(key, value)

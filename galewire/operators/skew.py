"""Equi-joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, expr
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampType,
)

from galewire.operators.sizing import (
    MeasuredFrame,
    broadcast_limit,
    checkpoint,
    measure,
    quoted,
)

_SAMPLE_FRACTION = 0.02
_SAMPLE_SEED = 17
# Bloom filter sizing: the number of keys per 64-bit word, and the broadcast size of each word in bytes.
_KEYS_PER_WORD, _BYTES_PER_WORD = 2, 64


def find_hot_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame | None:
    """Return the join keys that would overload a shuffle partition, with their salt count ``_salts``, or None.

    The total load is divided into twice as many buckets as there are partitions, and a key is hot if its
    load exceeds one bucket. There are therefore fewer hot keys than buckets, regardless of the data.
    """
    num_buckets = 2 * int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_counts = (
        left.select(*on).groupBy(*on).agg(count("*").cast("double").alias("_left"))
    )
    right_counts = right.groupBy(*on).agg(count("*").alias("_right"))
    load = expr("_left * (1 + coalesce(_right, 0))").alias("_load")
    metrics = {
        "total": F.sum("_load"),
        "any_hot": F.max("_load") * num_buckets > F.sum("_load"),
    }
    key_loads = measure(
        left_counts.join(right_counts, list(on), "left").select(*on, load), **metrics
    )
    if not key_loads.figures["any_hot"]:
        return None
    num_salts = ceil(col("_load") * num_buckets / key_loads.figures["total"]).alias(
        "_salts"
    )
    return key_loads.frame.select(*on, num_salts).filter("_salts > 1")


def sample_rows(frame: DataFrame) -> DataFrame:
    """Sample enough rows to detect hot keys. The sample affects only the query plan, never the result."""
    return frame.sample(_SAMPLE_FRACTION, _SAMPLE_SEED)


def _with_salts(
    frame: DataFrame, hot_keys: DataFrame, on: Sequence[str], salt_sql: str
) -> DataFrame:
    hot_keys = broadcast(hot_keys.toDF(*(f"_hot_{key}" for key in on), "_salts"))
    condition = expr(" AND ".join(f"{key} <=> _hot_{key}" for key in on))
    return (
        frame.join(hot_keys, condition, "left")
        .withColumn("_salt", expr(salt_sql))
        .drop(*hot_keys.columns)
    )


def _is_salt_source_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_salt_source_type(field.dataType) for field in data_type)
    return isinstance(data_type, (NumericType, StringType, TimestampType))


def replicate_for_salts(
    right: DataFrame, hot_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Replicate each row on the right side of a shuffle join once per ``_salt`` of its key."""
    return _with_salts(
        right, hot_keys, on, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    ).hint("merge")


def salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_sample: DataFrame,
    hash_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both inputs and the join keys for :func:`join_on`, salted if any key is hot.

    Left rows with the same join key and the same values in ``hash_cols`` get the same salt.
    """
    if (hot_keys := find_hot_keys(left_sample, right, on)) is None:
        return left, right.hint("merge"), list(on)
    left = _with_salts(
        left,
        hot_keys,
        on,
        f"coalesce(pmod(xxhash64({', '.join(['0', *hash_cols])}), _salts), 0)",
    )
    return left, replicate_for_salts(right, hot_keys, on), [*on, "_salt"]


def join_on(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, where: Column | None
) -> DataFrame:
    """Join on ``keys`` and the optional condition ``where``, keeping the left side's key columns."""
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    condition = expr(" AND ".join(f"{key} = _right_{key}" for key in keys))
    joined = left.join(right, condition if where is None else condition & where, how)
    return joined.drop("_salt", *(f"_right_{key}" for key in keys))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    left_sample: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join on the columns ``on`` and the condition ``where``; ``how`` is inner, left, semi or anti.

    The left rows of each hot key are distributed across salts by a content hash, which is deterministic
    across task retries, and that key's right rows are replicated to each salt. Exact duplicates share a
    salt; they, and hot keys on the right, are left to Spark's adaptive skew join handling.

    Hot key detection scans both sides an extra time, so ``right`` should be materialized. Unless ``left``
    is materialized too, ``left_sample`` should supply keys sampled before its expensive transformations.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hash_cols = [
        quoted(field.name)
        for field in left.schema
        if _is_salt_source_type(field.dataType)
    ]
    sample = sample_rows(left) if left_sample is None else left_sample
    return join_on(*salt_join_inputs(left, right, keys, sample, hash_cols), how, where)


def broadcast_or_salted_join(
    left: DataFrame,
    right: DataFrame | MeasuredFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    left_sample: DataFrame | None = None,
    costly_left: bool = False,
) -> DataFrame:
    """Checkpoint and measure ``right``, then broadcast it if it fits, or fall back to :func:`salted_join`.

    With ``costly_left``, ``left`` is checkpointed before a salted join to avoid recomputing it.
    """
    measured = right if isinstance(right, MeasuredFrame) else measure(right)
    if not (measured.fits_broadcast or left.isStreaming):
        return salted_join(
            checkpoint(left) if costly_left else left,
            measured.frame,
            on,
            how,
            where,
            left_sample,
        )
    hinted = measured.frame.hint("broadcast" if measured.fits_broadcast else "merge")
    return join_on(left, hinted, [on] if isinstance(on, str) else list(on), how, where)


def filter_by_keys(frame: DataFrame, keys: MeasuredFrame) -> DataFrame:
    """Semi-join ``frame`` with ``keys`` on all columns of ``keys``. Column types must match on both sides.

    If the keys are too large to broadcast, a Bloom filter drops most non-matching rows before the shuffle.
    """
    on = keys.frame.columns
    if not keys.fits_broadcast:
        num_words = (
            min(
                keys.rows // _KEYS_PER_WORD,
                broadcast_limit(frame.sparkSession) // _BYTES_PER_WORD,
            )
            + 1
        )
        key_hash = f"xxhash64({', '.join(map(quoted, on))})"
        word_idx = expr(f"pmod(shiftright({key_hash}, 6), {num_words})")
        mask = f"shiftleft(1L, int({key_hash} & 63))"
        bloom = keys.frame.groupBy(word_idx.alias("_word")).agg(
            expr(f"bit_or({mask}) AS _bits")
        )
        frame = frame.join(
            broadcast(bloom),
            (word_idx == col("_word")) & expr(f"(_bits & {mask}) != 0"),
            "semi",
        )
    return broadcast_or_salted_join(frame, keys, on, "semi")

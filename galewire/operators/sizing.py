"""Checkpoint intermediate results to durable storage and measure their actual size in the same pass."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from galewire.session import ensure_shared_folder
from galewire.sources.files import Location

# Session config keys: the maximum broadcast size in bytes, and the maximum number of graph edges per task.
BROADCAST_BYTES_CONF = "spark.galewire.broadcastBytes"
TASK_EDGES_CONF = "spark.galewire.taskEdges"

_MAX_BROADCAST_BYTES = 256 * 2**20
_HEAP_TO_BROADCAST_RATIO = 32
_SMALL_BYTES = 128 * 2**20
_WORD_BYTES = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes.

    Unless set in the session config, it is a capped fraction of the smaller of the driver and executor heaps.
    """
    if configured := spark.conf.get(BROADCAST_BYTES_CONF, None):
        return int(configured)
    jvm_context = spark.sparkContext._jsc.sc()
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    if not jvm_context.isLocal():
        heap_bytes = min(heap_bytes, jvm_context.executorMemory() * 2**20)
    return min(_MAX_BROADCAST_BYTES, heap_bytes // _HEAP_TO_BROADCAST_RATIO)


def task_edge_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_EDGES_CONF, "1000000"))


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame with the metrics that were observed while it was written."""

    frame: DataFrame
    rows: int
    bytes: int
    figures: dict[str, Any]

    @cached_property
    def fits_broadcast(self) -> bool:
        return self.bytes <= broadcast_limit(self.frame.sparkSession)

    def viewed_as(self, frame: DataFrame) -> MeasuredFrame:
        """Reuse these metrics for a derived DataFrame that only renames columns, drops columns or filters rows."""
        return replace(self, frame=frame)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _fixed_bytes(data_type: DataType) -> int | None:
    if isinstance(data_type, StructType):
        field_sizes = [_fixed_bytes(field.dataType) for field in data_type]
        return None if None in field_sizes else 2 * _WORD_BYTES + sum(field_sizes)
    return (
        None
        if isinstance(
            data_type, (StringType, BinaryType, ArrayType, MapType, VariantType)
        )
        else _WORD_BYTES
    )


def _value_bytes(value: str, data_type: DataType) -> str:
    """Return SQL that estimates the size of one value in a row, in bytes."""
    if fixed_size := _fixed_bytes(data_type):
        return f"{fixed_size}L"
    if isinstance(data_type, ArrayType) and (
        element_size := _fixed_bytes(data_type.elementType)
    ):
        payload_size_sql = f"{element_size}L * array_size({value})"
    else:
        payload_size_sql = f"octet_length({value if isinstance(data_type, BinaryType) else f'string({value})'})"
    return f"{2 * _WORD_BYTES}L + coalesce({payload_size_sql}, 0)"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory, so that it survives executor loss.

    The result has no size estimate. Spark would otherwise propagate the original plan's estimate, which
    joins multiply until, in a loop, the planner spends minutes on numbers with millions of digits.
    """
    spark = frame.sparkSession
    ensure_shared_folder(spark)
    checkpointed_jdf = frame.checkpoint()._jdf
    rdd = checkpointed_jdf.queryExecution().analyzed().rdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            rdd, checkpointed_jdf.schema(), False
        ),
        spark,
    )


def measure(frame: DataFrame, **extra_metrics: Column) -> MeasuredFrame:
    """Checkpoint a DataFrame, observing its row count, byte size and any extra metrics in the same pass."""
    row_bytes = " + ".join(
        _value_bytes(quoted(field.name), field.dataType) for field in frame.schema
    )
    metrics = {
        "rows": expr("count(*)"),
        "bytes": expr(f"coalesce(sum({row_bytes}), 0)"),
        **extra_metrics,
    }
    observation = Observation()
    checkpointed = checkpoint(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    observed = dict(observation.get)
    return MeasuredFrame(
        checkpointed, observed.pop("rows"), observed.pop("bytes"), observed
    )


def _input_bytes(spark: SparkSession, leaf) -> int:
    if (
        leaf.nodeName() == "LogicalRDD"
        and (checkpoint_dir := leaf.rdd().getCheckpointFile()).isDefined()
    ):
        return Location(spark, checkpoint_dir.get()).size()
    return int(leaf.stats().sizeInBytes())


def is_small(frame: DataFrame) -> bool:
    """Return whether a plan's inputs are so small that most cores would be idle. Affects performance only."""
    if frame.isStreaming:
        return False
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        _input_bytes(frame.sparkSession, leaves.apply(i)) < _SMALL_BYTES
        for i in range(leaves.size())
    )


def repartition_if_small(
    frame: DataFrame, *keys: str, small: bool | None = None
) -> DataFrame:
    """Repartition a small input across all cores ahead of expensive work. Large inputs are returned unchanged."""
    small = is_small(frame) if small is None else small
    return (
        frame.repartition(frame.sparkSession.sparkContext.defaultParallelism, *keys)
        if small
        else frame
    )

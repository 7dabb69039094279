"""Read feeds (directories of incoming Parquet files) as streams, and replay archived tables as feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter

from galewire.operators.sizing import is_small
from galewire.sources.files import Location
from galewire.sources.tables import COLUMNS, Sources, to_ddl_schema

REPLAY_BATCHES = 3
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # With changelog checkpointing, each batch uploads only its state changes.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the source table's declared schema."""
    reader = spark.readStream.schema(to_ddl_schema(COLUMNS[table]))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Configure new streams to keep state in RocksDB rather than on the heap, without overriding existing settings."""
    for name, value in _ROCKSDB_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def process_available_data(writer: DataStreamWriter) -> None:
    """Start a streaming query from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def _with_batch(df: DataFrame, num_batches: int) -> DataFrame:
    """Add a ``batch`` column that splits the rows, in stored order, into batches of roughly equal size."""
    indexed_df = df.withColumn("place", monotonically_increasing_id())
    boundaries = indexed_df.approxQuantile(
        "place", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batch_id = sum(
        ((col("place") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return indexed_df.withColumn("batch", batch_id).drop("place")


def _create_replay_session(
    spark: SparkSession, archives: list[DataFrame]
) -> SparkSession:
    """Return a replay session. State partitions are never coalesced, so small archives get at most one per core."""
    num_cores = spark.sparkContext.defaultParallelism
    if int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)) <= num_cores or not all(
        map(is_small, archives)
    ):
        return spark
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        _SHUFFLE_PARTITIONS_SETTING: num_cores,
    }.items():
        if session.conf.isModifiable(name) or name.startswith("spark.galewire."):
            session.conf.set(name, value)
    return session


def replay(
    sources: Sources,
    tables: Sequence[str],
    folder: str,
    build_writer: Callable[..., DataStreamWriter],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job from archived tables, stopping and resuming it between batches.

    ``build_writer`` takes one stream per table. The feeds remain in ``folder``, so live files can be added later.
    """
    spark = _create_replay_session(sources.spark, [sources[table] for table in tables])
    root = Location(spark, folder)
    with root.staging() as staging:
        for table in tables:
            _with_batch(sources[table], num_batches).write.parquet(
                f"{staging.path}/{table}", partitionBy="batch"
            )
            (root / table).create_folder()
        writer = build_writer(
            *(read_feed(spark, table, f"{folder}/{table}") for table in tables)
        )
        for batch_id in range(num_batches):
            for staged_path in staging.matches(f"*/batch={batch_id}/*.parquet"):
                table, _, file_name = staged_path.split("/")
                (staging / staged_path).publish_as(
                    root / table / f"{batch_id}-{file_name}"
                )
            process_available_data(writer)

"""A partitioned Parquet table that tracks which partitions are complete."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set

from galewire.sources.files import REPEATED_VALUES_WRITE_OPTIONS, Location

# The partition name Spark uses for an empty string.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Up to this many partitions, a task keeps a file open for each instead of sorting its rows by partition.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_MOST_OPEN_FILES = 32


class PartitionedTable:
    """A table with Hive-style ``column=value`` partitions and one marker file per partition in ``_progress``.

    A marker is empty while its partition is being written, and contains ``finished`` afterwards.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ):
        self.spark = spark
        self.schema = schema
        self.column = partition_column
        self.folder = Location(spark, path)

    @staticmethod
    def _marker(value: str | int) -> str:
        return f"_progress/{str(value).encode().hex()}.state"

    def unfinished(self, values: Sequence) -> list:
        existing_markers = set(self.folder.matches("_progress/*.state"))
        return [
            value
            for value in values
            if self._marker(value) not in existing_markers
            or not (self.folder / self._marker(value)).size()
        ]

    def replace(self, values: Sequence, df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, leaving all other partitions unchanged.

        Also enables concurrent output file writers for the session, unless they are already configured.
        """
        if self.spark.conf.get(_OPEN_FILES, None) is None:
            self.spark.conf.set(_OPEN_FILES, _MOST_OPEN_FILES)
        markers = [self.folder / self._marker(value) for value in values]
        for marker in markers:
            marker.write_text("")
        observation = Observation()
        observed_df = df.observe(observation, collect_set(self.column).alias("values"))
        writer = observed_df.write.options(
            partitionOverwriteMode="dynamic", **REPEATED_VALUES_WRITE_OPTIONS
        )
        writer.parquet(self.folder.path, "overwrite", self.column)

        # Dynamic partition overwrite skips partitions with no new rows, so truncate those explicitly.
        empty_partitions = {
            str(value) or _DEFAULT_PARTITION
            for value in set(values) - set(observation.get["values"])
        }
        for name in self.folder.matches(f"{self.column}=*"):
            if unquote(name.split("=", 1)[1]) in empty_partitions:
                df.drop(self.column).limit(0).write.parquet(
                    f"{self.folder.path}/{name}", "overwrite"
                )
        for marker in markers:
            marker.write_text("finished")

    def fill(
        self,
        values: Sequence,
        build_df: Callable[[list], DataFrame],
        batch_size: int,
        limit: int | None,
    ) -> list:
        """Backfill the incomplete partitions in ``values``, up to ``limit`` if given, and return the values written.

        Each commit writes ``batch_size`` partitions in one Spark job, so a crash loses at most one batch.
        """
        pending = self.unfinished(values)[:limit]
        for start in range(0, len(pending), batch_size):
            batch = pending[start : start + batch_size]
            self.replace(batch, build_df(batch))
        return pending

    def read(self) -> DataFrame:
        if not self.folder.matches(f"{self.column}=*"):
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.folder.path)
        return df.fillna("", [self.column])

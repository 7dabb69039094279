"""A table backed by versioned Parquet directories, with snapshots, appends and upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit
from pyspark.sql.types import ArrayType, StructType

from galewire.operators.sizing import checkpoint, measure
from galewire.operators.skew import broadcast_or_salted_join, filter_by_keys
from galewire.sources.files import REPEATED_VALUES_WRITE_OPTIONS, Location

_FULL, _APPEND, _MERGE = "full", "append", "merge"
# Lookups of up to this many values are pushed down as an IN list, and larger ones as a range filter.
_MAX_LISTED_VALUES = 1000


class VersionedTable:
    """A merge-on-read table. Each commit writes its own Parquet directory, visible once its ``_SUCCESS`` exists.

    Commits are atomic and old versions are immutable. Committing an existing version number is a
    no-op, which makes retries and stream replays idempotent. A commit writes only the rows it changes.
    Every ``compact_after`` commits, the table is compacted into a full snapshot, so no reader opens more
    directories than that. ``key`` names the non-null columns that :meth:`merge` upserts on. Files are
    sorted by the key, or else by the first columns, so a lookup on the leading column skips most pages.

    With ``clears_all_keys``, callers must also list the key of every merged row in ``cleared``.
    Readers then get the replaced keys from those tombstones instead of scanning the merged rows again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        compact_after: int = 64,
        clears_all_keys: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.compact_after = compact_after
        self.columns = StructType.fromDDL(schema).names
        self.clears_all_keys = clears_all_keys
        self.folder, self._order = Location(spark, path), self.key or self.columns[:2]

    def versions(self) -> list[int]:
        return sorted(self._commits())

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the snapshot at version ``as_of``, or the latest by default. It is empty before the first commit."""
        return self._current(as_of, lambda df: df)

    def look_up(
        self, lookup_df: DataFrame, column: str, as_of: int | None = None
    ) -> DataFrame:
        """Return the stored rows whose ``column`` value appears in ``lookup_df``.

        If the table receives merges, the column must be part of the key.
        """
        if not self._since_full(as_of):
            return self.read(as_of)
        keys = measure(
            lookup_df.select(column).distinct(),
            least=F.min(column),
            greatest=F.max(column),
        )
        if keys.rows <= _MAX_LISTED_VALUES:
            in_list = col(column).isin([value for (value,) in keys.frame.collect()])
            return self._current(as_of, lambda df: df.filter(in_list))
        in_range = col(column).between(
            lit(keys.figures["least"]), lit(keys.figures["greatest"])
        )
        return self._current(
            as_of,
            lambda df: broadcast_or_salted_join(
                df.filter(in_range), keys, column, "semi"
            ),
        )

    def written(self, version: int) -> DataFrame:
        """Return the rows written by the given commit."""
        return (
            self._scan({version: self._commits()[version]})
            .filter("NOT _cleared")
            .select(*self.columns)
        )

    def superseded(self, version: int) -> DataFrame:
        """Return the rows replaced or deleted by the given commit."""
        mode = self._commits()[version]
        if mode != _MERGE:
            return self.read(version - 1).filter(lit(mode == _FULL))
        keys = measure(
            self._replaced_keys({version: mode}).select(*self.key).distinct()
        )
        return self._current(version - 1, lambda df: filter_by_keys(df, keys))

    def replace(self, version: int, df: DataFrame) -> None:
        self._commit(version, _FULL, df)

    def append(self, version: int, df: DataFrame) -> None:
        self._commit(version, _APPEND, df)

    def merge(
        self, version: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all stored rows with the same key. Also delete stored rows for ``cleared`` keys."""
        self._commit(version, _MERGE, df, cleared)

    def _commits(self) -> dict[int, str]:
        name_parts = (
            marker.split("/")[0].split("-")
            for marker in self.folder.matches("[0-9]*-*/_SUCCESS")
        )
        return {int(version): mode for version, mode in name_parts}

    def _location(self, version: int, mode: str) -> Location:
        return self.folder / f"{version:020d}-{mode}"

    def _since_full(self, as_of: int | None = None) -> dict[int, str]:
        commits = {
            version: mode
            for version, mode in self._commits().items()
            if as_of is None or version <= as_of
        }
        base_version = max(
            (version for version, mode in commits.items() if mode == _FULL), default=0
        )
        return {
            version: mode
            for version, mode in commits.items()
            if version >= base_version
        }

    def _scan(self, commits: dict[int, str]) -> DataFrame:
        schema = f"{self.schema}, _version bigint, _cleared boolean"
        if not commits:
            return (
                self.spark.range(0)
                .select(inline(array().cast(ArrayType(StructType.fromDDL(schema)))))
                .limit(0)
            )
        return self.spark.read.schema(schema).parquet(
            *(self._location(*commit).path for commit in commits.items())
        )

    def _replaced_keys(self, merges: dict[int, str]) -> DataFrame:
        """Return the keys replaced by these merges, each with its merge's ``_version``. May contain duplicates."""
        df = self._scan(merges)
        return (df.filter("_cleared") if self.clears_all_keys else df).select(
            *self.key, "_version"
        )

    def _current(
        self, as_of: int | None, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the rows that pass ``key_filter`` and were not superseded by a later merge."""
        commits = self._since_full(as_of)
        df = key_filter(self._scan(commits).filter("NOT _cleared"))
        if merges := {
            version: mode
            for version, mode in commits.items()
            if mode == _MERGE and version > min(commits)
        }:
            latest_versions = (
                key_filter(self._replaced_keys(merges))
                .groupBy(*self.key)
                .agg(F.max("_version").alias("_newest"))
            )
            df = broadcast_or_salted_join(
                df, latest_versions, self.key, "anti", expr("_version < _newest")
            )
        return df.select(*self.columns)

    def _commit(
        self, version: int, mode: str, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        versions = self.versions()
        if version in versions:
            return
        if version < max(versions, default=0):
            raise ValueError(
                f"Version {version} would come before those committed to {self.folder.path}."
            )
        commit_df = df.selectExpr(*self.columns, "false AS _cleared")
        if cleared is not None:
            commit_df = commit_df.unionByName(
                cleared.selectExpr(*self.key, "true AS _cleared"),
                allowMissingColumns=True,
            )
        if mode != _FULL and len(self._since_full()) >= self.compact_after:
            commit_df = checkpoint(commit_df)
            existing_df = self.read().withColumn("_cleared", lit(False))
            if mode == _MERGE:
                existing_df = broadcast_or_salted_join(
                    existing_df,
                    commit_df.select(*self.key).distinct(),
                    self.key,
                    "anti",
                )
            mode = _FULL
            commit_df = existing_df.union(
                commit_df.filter("NOT _cleared")
            ).repartitionByRange(*self._order)
        writer = self._writer(
            commit_df.withColumn("_version", lit(version).cast("long"))
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(self._location(version, mode).path, "overwrite")

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.sortWithinPartitions(*self._order).write


class PairTable(VersionedTable):
    """A versioned table for spatial join output, written without sorting.

    The output is already spatially clustered, so a row group repeats a few assets and warnings, and dictionary
    filtering serves lookups. Sorting would spill every pair with its geometry, and scatter the repeated values.
    """

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(**REPEATED_VALUES_WRITE_OPTIONS)

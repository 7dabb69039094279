"""A copy of a spatial table, bucketed by grid cell to minimize shuffling in repeated joins."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, isnotnull, pmod, xxhash64

from galewire.functions.pieces import STORM_GRID, make_cell_keys_udf
from galewire.operators.sizing import checkpoint, is_small, quoted
from galewire.operators.skew import salt_join_inputs, sample_rows
from galewire.operators.spatial_join import (
    ShapeIndex,
    intersecting_pairs,
    single_cell_pairs,
    split_single_cell_rows,
)
from galewire.session import make_unique_name
from galewire.sources.files import Location
from galewire.sources.tiled import TILES, TiledTable, build_tile_predicate

_BUCKET_COLUMNS = ["_cell", "_salt"]
# Every bucket holds rows from every tile, so pages must be small for a selective query to skip most of them.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.row.count.limit": "2000",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since bucketing requires the catalog. Dropping the table keeps its files."""
    table_name = f"spark_catalog.default.{make_unique_name('placed')}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class CellBucketedTable:
    """Stores points and simple shapes decoded, deduplicated by ``key`` and bucketed by cell. Other shapes are tiled."""

    def __init__(self, rows: DataFrame, key: str, path: str):
        """Write the bucketed copy, unless a previous run already completed it."""
        self.spark = rows.sparkSession
        self.key = key
        self.columns = rows.columns
        self._folder = Location(self.spark, path)
        single_cell_df, other_df = split_single_cell_rows(
            rows.filter(isnotnull(key)), STORM_GRID
        )
        tile = expr(STORM_GRID.enclosing_sql("_cell", TILES))
        # Without skew the salt is always 0. Spark would fold a literal out of the keys, and then shuffle twice.
        single_cell_df = single_cell_df.withColumns(
            {"_tile": tile, "_salt": pmod(xxhash64(key), 1)}
        )
        if not self._finished():
            self._write(single_cell_df, rows)
        self._placed = self._read(single_cell_df)
        self._others = TiledTable(other_df, f"{path}/shapes")
        skewed_cells = self._placed.filter("_salt > 0").groupBy("_cell")
        self._salts = checkpoint(skewed_cells.agg(expr("max(_salt) + 1 AS _salts")))

    def pairs(
        self, index: ShapeIndex, columns: Sequence[str], where: Column | None = None
    ) -> DataFrame:
        """Return :func:`intersecting_pairs` against a storm grid index, keeping this table's key and ``columns``."""
        if index.grid != STORM_GRID:
            raise ValueError(
                "A placed table can only be joined with an index on the storm grid."
            )
        tile_filter = build_tile_predicate(index)
        unused = [
            name
            for name in self.columns
            if name not in (self.key, "geometry", *columns)
        ]
        bucketed_df = self._placed.filter(tile_filter).drop("_tile", *unused)
        tiled_df = self._others.near(index).drop(*unused)
        tiled_pairs = intersecting_pairs(
            tiled_df, index, self.key, where, many_points=False
        )
        return single_cell_pairs(
            bucketed_df, self._salts, index, self.key, where
        ).unionByName(tiled_pairs)

    def _finished(self) -> list[str]:
        """Return the directory names of completed copies. Each name ends in its bucket count."""
        return sorted(
            marker.split("/")[0] for marker in self._folder.matches("cells_*/_SUCCESS")
        )

    def _write(self, single_cell_df: DataFrame, rows: DataFrame) -> None:
        num_buckets = self.spark.sparkContext.defaultParallelism
        if not is_small(rows):
            num_buckets = max(
                num_buckets, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            )
        # The other side of the join isn't known yet, so salt each cell based on its own row count.
        sample_df = sample_rows(rows).select(
            explode(make_cell_keys_udf(STORM_GRID)("geometry")).alias("_cell")
        )
        salted_df, _, _ = salt_join_inputs(
            single_cell_df, sample_df.limit(0), ["_cell"], sample_df, [quoted(self.key)]
        )
        deduped_df = salted_df.repartition(
            num_buckets, *_BUCKET_COLUMNS
        ).dropDuplicates([*_BUCKET_COLUMNS, self.key])
        target = self._folder / f"{make_unique_name('cells')}_{num_buckets}"
        with _temporary_external_table(self.spark) as table_name:
            writer = deduped_df.write.bucketBy(num_buckets, *_BUCKET_COLUMNS).sortBy(
                "_tile"
            )
            writer.saveAsTable(
                table_name, "parquet", path=target.absolute(), **_WRITE_OPTIONS
            )

    def _read(self, df: DataFrame) -> DataFrame:
        dir_name = self._finished()[0]
        location = (
            (self._folder / dir_name)
            .absolute()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        layout = f"CLUSTERED BY ({', '.join(_BUCKET_COLUMNS)}) INTO {dir_name.rsplit('_', 1)[1]} BUCKETS LOCATION '{location}'"
        with _temporary_external_table(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({df.schema.toNullable().toDDL()}) USING parquet {layout}"
            )
            return self.spark.table(table_name)

"""A copy of a spatial table, clustered by tile so that queries over a small area skip most of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from galewire.functions.pieces import Grid, make_cell_keys_udf
from galewire.operators.spatial_join import ShapeIndex
from galewire.sources.files import Location

# Two-degree cells. There are 65,536 of them, which bounds the size of the tile predicate's IN list.
TILES = Grid(level=-1)


def build_tile_predicate(index: ShapeIndex) -> str:
    """Build a SQL predicate matching rows whose ``_tile`` overlaps an indexed shape."""
    tiles = (
        index.pieces.frame.selectExpr(index.grid.enclosing_sql("_cell", TILES))
        .distinct()
        .collect()
    )
    return f"_tile IN ({', '.join(str(tile) for (tile,) in tiles) or 'NULL'})"


class TiledTable:
    """Stores each row once per tile it intersects. Rows without a geometry have no tiles and are dropped."""

    def __init__(self, rows: DataFrame, path: str):
        """Write the tiled copy, unless a previous run already completed it."""
        spark = rows.sparkSession
        tiled_df = rows.withColumn(
            "_tile", explode(make_cell_keys_udf(TILES)("geometry"))
        )
        if not Location(spark, path).matches("_SUCCESS"):
            # Rebalancing splits a skewed tile across several tasks.
            tiled_df.hint("rebalance", "_tile").sortWithinPartitions(
                "_tile"
            ).write.parquet(path, "overwrite")
        self._stored = spark.read.schema(tiled_df.schema).parquet(path)

    def near(self, index: ShapeIndex) -> DataFrame:
        """Return every row that intersects an indexed shape. The result may include nearby rows and duplicates."""
        return self._stored.filter(build_tile_predicate(index)).drop("_tile")

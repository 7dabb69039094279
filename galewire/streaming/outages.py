"""Match the outage feed with the warning feed in a stream-stream join, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from galewire.functions.pieces import make_tessellate_udf
from galewire.functions.predicates import pieces_intersect
from galewire.functions.times import time_slot
from galewire.operators.spatial_join import BOUNDARY_GRID, OTHER, OWN, with_pieces
from galewire.plans import scope
from galewire.session import new_working_folder
from galewire.sources.catalog import new_working_table
from galewire.sources.files import Location
from galewire.sources.tables import Sources, to_ddl_schema
from galewire.streaming.feeds import enable_rocksdb_state_store, replay

_MATCH_COLUMNS = {
    "outage_id": "bigint",
    "warning_id": "string",
    "asset_id": "string",
    "started_at": "timestamp",
    "customers_out": "bigint",
}


def _load_bucketed_assets(infrastructure: DataFrame, path: str) -> DataFrame:
    """Load assets bucketed by ID to avoid shuffling them in each batch. Restarts reuse the stored copy."""
    spark = infrastructure.sparkSession
    table = new_working_table(spark, "shapes")
    folder = Location(spark, path)
    if success_markers := folder.matches("[0-9]*/_SUCCESS"):
        num_buckets = success_markers[0].split("/")[0]
        layout = f"(asset_id string, geometry binary) USING parquet CLUSTERED BY (asset_id) INTO {num_buckets} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table} {layout} LOCATION {{folder}}",
            folder=(folder / num_buckets).uri(),
        )
    else:
        num_buckets = spark.conf.get("spark.sql.shuffle.partitions")
        assets_df = (
            scope.as_assets(infrastructure)
            .select("asset_id", "geometry")
            .dropDuplicates(["asset_id"])
        )
        writer = assets_df.write.bucketBy(int(num_buckets), "asset_id")
        writer.saveAsTable(
            table, "parquet", "overwrite", path=(folder / num_buckets).uri()
        )
    return spark.table(table)


class OutageMatches:
    """Logs each outage with every warning product that was in force over the asset when the outage started.

    The join state is keyed by cell and day. To spread hot keys, such as a city on a stormy day, outages are salted
    across ``num_salts`` keys and warnings are replicated to each. That number must not change across restarts.
    There is no watermark, since late rows must always count, so the state is kept on disk.
    """

    def __init__(self, infrastructure: DataFrame, folder: str, num_salts: int = 4):
        self.spark = infrastructure.sparkSession
        self.folder = folder
        self.salts = num_salts
        self.shapes = _load_bucketed_assets(infrastructure, f"{folder}/assets")

    def writer(
        self, outage_feed: DataFrame, warning_feed: DataFrame
    ) -> DataStreamWriter:
        enable_rocksdb_state_store(outage_feed.sparkSession)
        enriched_df = outage_feed.drop("restored_at", "cause").join(
            self.shapes, "asset_id"
        )
        salt = pmod(xxhash64("outage_id"), lit(self.salts)).cast("int")
        outages_df = enriched_df.withColumns(
            {"slot": time_slot("started_at"), "salt": salt}
        )
        warnings_df = scope.explode_time_slots(
            scope.select_warnings(warning_feed, year=None), "warning_id"
        )
        tessellation = make_tessellate_udf(BOUNDARY_GRID)("geometry")
        outage_pieces, warning_pieces = (
            with_pieces(df, tessellation, side).drop("geometry")
            for df, side in ((outages_df, OWN), (warnings_df, OTHER))
        )
        warning_pieces = warning_pieces.withColumn(
            "salt", explode(lit(list(range(self.salts))))
        )
        condition = scope.in_force_at("started_at") & expr(pieces_intersect(OWN, OTHER))
        matches = (
            outage_pieces.join(warning_pieces, ["_cell", "slot", "salt"])
            .filter(condition)
            .select(*_MATCH_COLUMNS)
        )
        writer = matches.dropDuplicates(["outage_id", "warning_id"]).writeStream.format(
            "parquet"
        )
        return writer.options(
            path=f"{self.folder}/matches", checkpointLocation=f"{self.folder}/progress"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(to_ddl_schema(_MATCH_COLUMNS)).parquet(
            f"{self.folder}/matches"
        )


def stream_outage_warning_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both archives, logging each outage with its matching warnings."""
    sources = Sources(spark, data_dir)
    folder = new_working_folder(spark, "outage_matches")
    job = OutageMatches(sources["infrastructure"], folder)
    replay(
        sources, ["outage_reports", "weather_warnings"], f"{folder}/feeds", job.writer
    )
    return job.read()

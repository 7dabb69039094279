"""Hourly warning counts per state, kept in Spark's state store and upserted as they change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter

from galewire.functions.pieces import make_tessellate_udf
from galewire.functions.predicates import pieces_intersect
from galewire.functions.times import hour_start
from galewire.operators.skew import broadcast_or_salted_join
from galewire.operators.spatial_join import OTHER, OWN, with_pieces
from galewire.plans import scope
from galewire.session import new_working_folder
from galewire.sources.tables import Sources
from galewire.sources.versioned import VersionedTable
from galewire.streaming.feeds import enable_rocksdb_state_store, replay

_KEY_COLUMNS = ("state_code", "hour_start", "warning_type")
_SCHEMA = """state_code string, hour_start timestamp, warning_type string,
    products bigint, emergencies bigint, max_wind_tag double"""


class HourlyCounts:
    """Aggregates warnings by hour with no watermark, so late rows always count. State is a few facts per product."""

    def __init__(self, sources: Sources, folder: str):
        self.folder = folder
        self.boundaries = scope.build_state_index(sources)
        self.hours = VersionedTable(
            sources.spark, f"{folder}/hours", _SCHEMA, _KEY_COLUMNS
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Streams lack exact distinct counts, so rows are unpivoted and deduplicated first."""
        enable_rocksdb_state_store(feed.sparkSession)
        warnings_df = scope.select_warnings(feed, year=None).filter(
            "issued IS NOT NULL"
        )
        tessellation = make_tessellate_udf(self.boundaries.grid)("geometry")
        pieces = with_pieces(
            warnings_df.withColumn("hour_start", hour_start("issued")),
            tessellation,
            OWN,
        )
        joined_df = broadcast_or_salted_join(
            pieces,
            self.boundaries.pieces,
            "_cell",
            where=expr(pieces_intersect(OWN, OTHER)),
        )
        facts = joined_df.selectExpr(
            *_KEY_COLUMNS,
            """stack(3,
                warning_id, NULL, NULL,
                NULL, if(is_emergency, warning_id, NULL), NULL,
                NULL, NULL, wind_tag
            ) AS (product, emergency, wind_tag)""",
        )
        counts = (
            facts.dropDuplicates()
            .groupBy(*_KEY_COLUMNS)
            .agg(
                count("product").alias("products"),
                count("emergency").alias("emergencies"),
                F.max("wind_tag").alias("max_wind_tag"),
            )
        )
        writer = counts.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self.hours.versions():
            # A replayed batch is already committed, but must still run for the state store to advance.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self.hours.merge(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.hours.read()


def stream_state_warning_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into the live dashboard's hourly warning counts per state."""
    sources = Sources(spark, data_dir)
    folder = new_working_folder(spark, "warning_hours")
    job = HourlyCounts(sources, folder)
    replay(sources, ["weather_warnings"], f"{folder}/feeds", job.writer)
    return job.read()

"""Apply the infrastructure change feed and refresh the exposure of the affected assets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, when

from galewire.functions.geometry import describe
from galewire.operators.sizing import checkpoint, measure
from galewire.operators.spatial_join import (
    ShapeIndex,
    index_shapes,
    intersecting_pairs,
    prune_index,
    deduplicate_by_key,
)
from galewire.operators.versions import max_row_per_key
from galewire.plans import scope
from galewire.plans.exposure_job import PAIR_COLUMNS, PAIR_SCHEMA
from galewire.session import new_working_folder
from galewire.sources.tables import COLUMNS, Sources, to_ddl_schema
from galewire.sources.versioned import PairTable, VersionedTable

CHANGE_TYPES = ("added", "changed", "removed")


def with_rejection_reason(feed: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why a change is rejected, or null if it is valid."""
    unknown_type = ~col("change_type").isin(*CHANGE_TYPES).eqNullSafe(True)
    unreadable_geometry = isnotnull("geometry") & isnull(describe("geometry")["type"])
    reason = when(unknown_type, "unknown_change_type").when(
        unreadable_geometry, "unreadable_geometry"
    )
    return feed.withColumn("reason", reason)


def get_latest_valid_changes(validated: DataFrame) -> DataFrame:
    """Return the latest valid change for each asset."""
    return max_row_per_key(
        validated.filter("reason IS NULL").drop("reason"),
        ["id"],
        ["changed_at", "change_id"],
    )


def _filter_newer_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Keep only the changes that are newer than the last change applied to their asset."""
    last_applied = applied.filter("change_id IS NOT NULL").selectExpr(
        "id AS known_id", "(changed_at, change_id) AS known"
    )
    return changes.join(
        last_applied, expr("id = known_id AND (changed_at, change_id) <= known"), "anti"
    )


class InfrastructureTable:
    """The infrastructure table with changes applied.

    Every row, including tombstones, records the change that produced it, so that a late or duplicate
    change can never overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        columns = COLUMNS["infrastructure_changes"]
        self.rows = VersionedTable(
            spark, f"{folder}/rows", to_ddl_schema(columns), ["id"]
        )
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            to_ddl_schema({**columns, "reason": "string"}),
            ["change_id"],
        )

    def load(self, infrastructure: DataFrame) -> None:
        """Overwrite the table with a full extract."""
        snapshot = deduplicate_by_key(infrastructure, "id").unionByName(
            self.rows.read(as_of=-1), allowMissingColumns=True
        )
        self.rows.replace(self.rows.next_version(), snapshot)

    def apply(self, feed: DataFrame) -> int:
        """Upsert and delete by id, quarantine invalid changes, and return the number of changed assets."""
        validated = checkpoint(
            with_rejection_reason(feed.dropDuplicates(["change_id"]))
        )
        self.quarantine.merge(
            self.quarantine.next_version(), validated.filter("reason IS NOT NULL")
        )
        new_changes = measure(
            _filter_newer_changes(
                get_latest_valid_changes(validated), self.rows.look_up(validated, "id")
            )
        )
        if new_changes.rows:
            self.rows.merge(self.rows.next_version(), new_changes.frame)
        return new_changes.rows

    def read(self) -> DataFrame:
        return (
            self.rows.read()
            .filter("NOT change_type <=> 'removed'")
            .select(*COLUMNS["infrastructure"], "change_id")
        )


def infrastructure_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the infrastructure after applying the full change feed, with the last change applied to each row."""
    sources = Sources(spark, data_dir)
    table = InfrastructureTable(spark, new_working_folder(spark, "infrastructure"))
    table.load(sources["infrastructure"])
    table.apply(sources["infrastructure_changes"])
    return (
        table.read()
        .withColumn("names", col("names.primary"))
        .withColumnRenamed("names", "asset_name")
    )


def exposure_by_asset_table(spark: SparkSession, folder: str) -> VersionedTable:
    return PairTable(spark, folder, PAIR_SCHEMA, ["asset_id"], clears_all_keys=True)


def build_exposure_rows(features: DataFrame, warning_index: ShapeIndex) -> DataFrame:
    """Build full exposure rows for the features that are assets. Rows with the same id must be exact duplicates."""
    assets = scope.select_with_geometry(scope.select_assets(features), PAIR_COLUMNS)
    return intersecting_pairs(assets, warning_index, "asset_id", exact_copies=True)


def refresh_exposure(
    table: VersionedTable, feed: DataFrame, warning_index: ShapeIndex
) -> int:
    """Recompute and replace the exposure pairs of the assets changed by the feed, and return the new version.

    Each asset's latest applied change is tracked in a side table, so the feed may arrive out of order.
    The side table is written last, so a failed refresh can be retried.
    """
    schema = "id string, changed_at timestamp, change_id bigint"
    applied = VersionedTable(
        table.spark, f"{table.folder.path}/applied_changes", schema, ["id"]
    )
    latest_changes = get_latest_valid_changes(with_rejection_reason(feed))
    changes = checkpoint(
        _filter_newer_changes(latest_changes, applied.look_up(feed, "id"))
    )
    version = table.next_version()
    upserts = changes.filter("change_type != 'removed'")
    table.merge(
        version,
        build_exposure_rows(upserts, prune_index(warning_index, upserts)),
        scope.as_assets(changes),
    )
    applied.merge(version, changes)
    return version


def exposure_refresh_asset_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exposure table, refresh it from the change feed, and return the pairs that were lost or gained."""
    sources = Sources(spark, data_dir)
    table = exposure_by_asset_table(spark, new_working_folder(spark, "exposure"))
    warning_index = index_shapes(
        scope.select_with_geometry(scope.warnings(sources), PAIR_COLUMNS)
    )
    table.replace(0, build_exposure_rows(sources["infrastructure"], warning_index))
    version = refresh_exposure(table, sources["infrastructure_changes"], warning_index)

    pair_keys = ["asset_id", "warning_id"]
    values = struct("asset_class", "warning_type")
    old = table.superseded(version).select(*pair_keys, values.alias("old"))
    new = table.written(version).select(*pair_keys, values.alias("new"))
    unmatched = old.join(new, pair_keys, "full").filter("old IS NULL OR new IS NULL")
    return unmatched.selectExpr(
        *pair_keys,
        "if(new IS NULL, 'lost', 'gained') AS pair_change",
        "inline(array(coalesce(new, old)))",
    )

"""Detailed single-state analysis of exposure coverage, frequency and severity.

Unlike the batch job, this analysis keeps every polygon of a product and does not deduplicate source rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)

from galewire.functions.geometry import describe, sql_type_name
from galewire.functions.ratios import percentage, rounded_ratio
from galewire.operators.sizing import checkpoint, measure
from galewire.operators.spatial_join import (
    index_shapes,
    intersecting_pairs,
    spatial_semi_join,
)
from galewire.plans import scope
from galewire.plans.exposure_job import PAIR_COLUMNS, to_exposure_rows
from galewire.plans.scope import (
    IS_OBSERVED_TORNADO,
    IS_THUNDERSTORM,
    IS_TORNADO,
    count_where,
)
from galewire.session import run_concurrently
from galewire.sources.catalog import (
    check_write_path,
    read_table,
    replace_table,
    new_working_table,
)
from galewire.sources.tables import Sources

TORNADO_COLUMNS = (
    "warning_id",
    "issued",
    "expired",
    "tornado_tag",
    "damage_tag",
    "is_emergency",
    "geometry",
)


class StateAnalysis:
    """Exposure reports for one state. Assets are checkpointed once, so later reports only load and join warnings."""

    def __init__(
        self,
        sources: Sources,
        state: str = scope.HOME_STATE,
        year: int = scope.YEAR,
        warning_types: Sequence[str] = scope.WARNING_TYPES,
        asset_classes: Sequence[str] = scope.ASSET_CLASSES,
    ):
        self.spark = sources.spark
        self.state = state
        self.year = year
        self.warning_types = warning_types
        self._boundary, self._all_warnings, self._all_assets = scope.load_run_inputs(
            sources, [state], year, warning_types, asset_classes
        )
        self._stored_warnings: DataFrame | None = None
        self._stored_assets: DataFrame | None = None

    def warnings(self, condition: str = "true") -> DataFrame:
        """Return the warning rows that intersect the state and match ``condition``."""
        if self._stored_warnings is not None:
            return self._stored_warnings.filter(condition)
        return spatial_semi_join(
            self._all_warnings.filter(condition), self._boundary, many_points=False
        )

    def assets(self) -> DataFrame:
        """Return the asset rows that intersect the state."""
        return spatial_semi_join(self._asset_rows(), self._boundary)

    def prepare_for_many_reports(self) -> None:
        """Eagerly checkpoint the state's warnings and assets so that concurrent reports can reuse them."""
        self._stored_warnings, self._all_assets = run_concurrently(
            self.spark,
            lambda: checkpoint(self.warnings()),
            lambda: self._assets(named=True),
        )

    def _asset_rows(self) -> DataFrame:
        return self._all_assets.select(
            "asset_id", "asset_class", "asset_name", "geometry"
        )

    @cached_property
    def _tornadoes(self) -> DataFrame:
        return checkpoint(
            scope.get_latest_versions(self.warnings(IS_OBSERVED_TORNADO)).select(
                *TORNADO_COLUMNS
            )
        )

    def _assets(self, named: bool = False) -> DataFrame:
        """Return the state's checkpointed assets. Names can be long, so ``asset_name`` is only read on demand."""
        if self._stored_assets is None or (
            named and "asset_name" not in self._stored_assets.columns
        ):
            assets_df = spatial_semi_join(
                self._asset_rows() if named else self._asset_rows().drop("asset_name"),
                self._boundary,
            )
            self._stored_assets = checkpoint(
                assets_df.withColumn("asset_row", monotonically_increasing_id())
            )
        return self._stored_assets.withColumn("asset_geometry", col("geometry"))

    def pairs(self, *columns: str, warned: DataFrame | None = None) -> DataFrame:
        """Return ``columns`` for each intersecting asset-warning pair, even if they intersect outside the state.

        ``warned`` supplies the warning rows to join and defaults to all of the state's warnings.
        """
        assets_df, warning_index = run_concurrently(
            self.spark,
            lambda: self._assets(named="asset_name" in columns),
            lambda: index_shapes(
                scope.select_with_geometry(
                    self.warnings() if warned is None else warned, columns
                )
            ),
        )
        projected_df = scope.select_with_geometry(assets_df, ["asset_row", *columns])
        return intersecting_pairs(
            projected_df, warning_index, "asset_row", unique=True
        ).select(*columns)

    def store(self, table: str) -> DataFrame:
        """Overwrite ``table`` with the state's exposure rows and read it back."""
        check_write_path(self.spark, table)
        replace_table(
            to_exposure_rows(self.pairs(*PAIR_COLUMNS), self.state, self.year), table
        )
        return read_table(self.spark, table)

    def warning_type_counts(self) -> DataFrame:
        by_type = self.warnings().groupBy(col("warning_type").alias("phenom"))
        counts = measure(
            by_type.agg(count("*").alias("warning_count")), total=F.sum("warning_count")
        )
        return counts.frame.withColumn(
            "total_warnings", lit(counts.figures["total"]).cast("long")
        )

    def asset_profile(self) -> DataFrame:
        assets_df = spatial_semi_join(
            self._asset_rows().drop("asset_name"), self._boundary
        )
        types_df = assets_df.select(
            "asset_class", sql_type_name(describe("geometry")).alias("geometry_type")
        )
        return (
            types_df.groupBy(*types_df.columns)
            .agg(count("*").alias("asset_count"))
            .orderBy(desc("asset_count"))
        )

    def exposure_summary(self) -> DataFrame:
        group_columns = ["asset_class", "warning_type"]
        counts_df = scope.aggregate_pair_counts(
            self.pairs(*group_columns, "asset_id", "warning_id"), *group_columns
        )
        count_columns = [
            "asset_warning_intersections",
            "unique_exposed_assets",
            "distinct_warnings",
        ]
        return counts_df.toDF(*group_columns, *count_columns).orderBy(*group_columns)

    def asset_totals(self) -> DataFrame:
        return (
            self._assets()
            .groupBy("asset_class")
            .agg(count_distinct("asset_id").alias("total_assets"))
        )

    def exposed_asset_counts(self) -> DataFrame:
        pairs_df = self.pairs("asset_class", "warning_type", "asset_id")
        return pairs_df.groupBy("asset_class", "warning_type").agg(
            count_distinct("asset_id").alias("exposed_assets")
        )

    def exposure_rate(self) -> DataFrame:
        counts_df = self.exposed_asset_counts().join(self.asset_totals(), "asset_class")
        rates_df = counts_df.withColumn(
            "exposure_pct", percentage("exposed_assets", "total_assets")
        )
        return rates_df.orderBy("asset_class", "warning_type")

    def _products_with_assets(self, condition: str) -> DataFrame:
        """Return the latest row per product among warning rows that match ``condition`` and intersect an asset."""
        warnings_df = checkpoint(
            self.warnings(condition).withColumn(
                "warning_row", monotonically_increasing_id()
            )
        )
        matched_df = self.pairs("warning_row", warned=warnings_df).distinct()
        return scope.get_latest_versions(
            warnings_df.join(matched_df, "warning_row", "semi").drop("warning_row")
        )

    def tornado_characteristics(self) -> DataFrame:
        by_tags = self._products_with_assets(IS_TORNADO).groupBy(
            "tornado_tag", "damage_tag", "is_emergency"
        )
        return by_tags.agg(count("*").alias("warning_count")).orderBy(
            desc("warning_count")
        )

    def thunderstorm_profile(self) -> DataFrame:
        tags = ("wind_tag", "hail_tag")
        agg_exprs = (
            f"{agg_func}({tag}) AS {agg_func}_{tag}"
            for tag in tags
            for agg_func in ("min", "max", "avg")
        )
        return self._products_with_assets(IS_THUNDERSTORM).selectExpr(
            "count(*) AS warnings", *agg_exprs
        )

    def exposure_frequency(self) -> DataFrame:
        """Aggregate exposure counts and severity per asset. ``OBSERVED`` tags on thunderstorm warnings also count."""
        severity_columns = [
            "warning_type",
            "wind_tag",
            "hail_tag",
            "tornado_tag",
            "is_emergency",
        ]
        pairs_df = self.pairs("asset_id", "asset_class", *severity_columns)
        return pairs_df.groupBy("asset_id", "asset_class").agg(
            count("*").alias("total_exposures"),
            count_where(IS_THUNDERSTORM, "sv_exposures"),
            count_where(IS_TORNADO, "tornado_exposures"),
            F.max("wind_tag").alias("max_wind_tag"),
            F.max("hail_tag").alias("max_hail_tag"),
            expr("max(int(tornado_tag <=> 'OBSERVED'))").alias(
                "observed_tornado_exposure"
            ),
            expr("max(int(is_emergency <=> true))").alias("emergency_exposure"),
        )

    def frequency_summary(self) -> DataFrame:
        return (
            self.exposure_frequency()
            .groupBy("asset_class")
            .agg(
                count("*").alias("exposed_assets"),
                rounded_ratio(F.sum("total_exposures"), count("*")).alias(
                    "avg_total_exposures"
                ),
                F.max("total_exposures").alias("max_total_exposures"),
                rounded_ratio(F.sum("tornado_exposures"), count("*")).alias(
                    "avg_tornado_exposures"
                ),
                F.sum("observed_tornado_exposure").alias(
                    "assets_exposed_to_observed_tornado"
                ),
                F.sum("emergency_exposure").alias("assets_exposed_to_emergency"),
            )
            .orderBy("asset_class")
        )

    def observed_tornadoes(self) -> DataFrame:
        return self._tornadoes

    def observed_tornado_assets(self) -> DataFrame:
        asset_columns = ["asset_id", "asset_class", "asset_name", "asset_geometry"]
        pairs_df = self.pairs(
            *asset_columns,
            "warning_id",
            "damage_tag",
            "is_emergency",
            warned=self._tornadoes,
        )
        return pairs_df.withColumnRenamed("asset_geometry", "geometry")

    def assets_under_tornadoes(self) -> DataFrame:
        """Return distinct assets under observed tornado warnings. The more selective tornado filter runs first."""
        exposed_df = spatial_semi_join(
            self._asset_rows(),
            index_shapes(self._tornadoes.select("geometry")),
            "asset_id",
        )
        return spatial_semi_join(
            exposed_df, self._boundary, "asset_id", many_points=False
        )

    def observed_asset_counts(self) -> DataFrame:
        by_class = self.assets_under_tornadoes().groupBy("asset_class")
        return by_class.agg(count("*").alias("exposed_assets")).orderBy("asset_class")


def _create_home_state_analysis(spark: SparkSession, data_dir: str) -> StateAnalysis:
    return StateAnalysis(Sources(spark, data_dir))


def state_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warning rows that intersect the home state."""
    return scope.with_archive_names(
        _create_home_state_analysis(spark, data_dir)
        .warnings()
        .drop("wfo", "vtec_year", "updated_at")
    )


def state_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset rows that intersect the home state."""
    return _create_home_state_analysis(spark, data_dir).assets()


def state_exposure_job(
    spark: SparkSession, data_dir: str, table: str | None = None, **kwargs
) -> DataFrame:
    """Write and return a state's exposure table with run metadata. ``kwargs`` are passed to ``StateAnalysis``."""
    return StateAnalysis(Sources(spark, data_dir), **kwargs).store(
        table or new_working_table(spark, "exposure")
    )


def warning_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the home state's warning rows by type and in total."""
    return _create_home_state_analysis(spark, data_dir).warning_type_counts()


def asset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the home state's asset rows by class and geometry type."""
    return _create_home_state_analysis(spark, data_dir).asset_profile()


def asset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the home state's distinct assets by class, regardless of exposure."""
    return _create_home_state_analysis(spark, data_dir).asset_totals()


def exposed_asset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the home state's distinct exposed assets by class and warning type."""
    return _create_home_state_analysis(spark, data_dir).exposed_asset_counts()


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the home state's exposure pairs, distinct assets and distinct warnings by class and warning type."""
    return _create_home_state_analysis(spark, data_dir).exposure_summary()


def exposure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each asset class in the home state exposed to each warning type."""
    return _create_home_state_analysis(spark, data_dir).exposure_rate()


def tornado_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tornado warnings that intersect the home state's assets, grouped by their tags."""
    return _create_home_state_analysis(spark, data_dir).tornado_characteristics()


def thunderstorm_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind and hail statistics for thunderstorm warnings that intersect the home state's assets."""
    return _create_home_state_analysis(spark, data_dir).thunderstorm_profile()


def exposure_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warning frequency and severity for each exposed asset in the home state."""
    return _create_home_state_analysis(spark, data_dir).exposure_frequency()


def frequency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize repeated and high-severity exposure in the home state by asset class."""
    return _create_home_state_analysis(spark, data_dir).frequency_summary()


def observed_tornado_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home state's observed tornado warnings, one row per product."""
    return _create_home_state_analysis(spark, data_dir).observed_tornadoes()


def observed_tornado_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each asset row in the home state to the observed tornado warnings it intersects."""
    return _create_home_state_analysis(spark, data_dir).observed_tornado_assets()


def observed_grid_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home state's distinct power lines and substations under observed tornado warnings."""
    return StateAnalysis(
        Sources(spark, data_dir), asset_classes=scope.GRID_CLASSES
    ).assets_under_tornadoes()


def observed_asset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the home state's distinct assets under observed tornado warnings by class."""
    return _create_home_state_analysis(spark, data_dir).observed_asset_counts()

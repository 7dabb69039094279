"""Exposure over time: episodes, peak exposure, escalations and lead times."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    last,
    unix_micros,
    when,
)

from galewire.functions.times import MINUTE, minutes_between, time_slot
from galewire.operators import periods
from galewire.operators.sizing import MeasuredFrame, measure
from galewire.operators.spatial_join import (
    BOUNDARY_GRID,
    index_shapes,
    intersecting_pairs,
    aggregate_matches,
)
from galewire.plans import scope
from galewire.plans.scope import HAS_VALID_PERIOD, IS_TORNADO
from galewire.sources.tables import Sources


def asset_time_under_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's time under warning, merging overlapping warnings into episodes."""
    sources = Sources(spark, data_dir)
    warnings_df = scope.warnings(sources).filter(HAS_VALID_PERIOD)
    pairs_df = scope.exposure_pairs(
        scope.assets(sources), warnings_df, "issued", "expired"
    )
    duration_micros = unix_micros("ended") - unix_micros("began")
    return (
        periods.episodes(pairs_df, "asset_id", "issued", "expired")
        .groupBy("asset_id")
        .agg(
            count("*").alias("episodes"),
            (F.sum(duration_micros.cast("double")) / MINUTE).alias("warned_minutes"),
            (F.max(duration_micros) / MINUTE).alias("longest_minutes"),
            F.max("depth").alias("peak_warnings"),
        )
    )


def operator_peak_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each utility's peak number of assets under warning at the same time."""
    sources = Sources(spark, data_dir)
    assets_df = scope.assets(sources).filter("operator_id IS NOT NULL")
    warnings_df = scope.warnings(sources).filter(HAS_VALID_PERIOD)
    pairs_df = scope.exposure_pairs(
        assets_df, warnings_df, "operator_id", "issued", "expired"
    )
    disjoint_df = pairs_df.withColumn(
        "since", periods.takes_over_at("asset_id", "issued", "expired")
    ).filter("since < expired")
    peaks_df = periods.peak_overlap(disjoint_df, "operator_id", "since", "expired")
    totals_df = assets_df.groupBy("operator_id").agg(
        count_distinct("asset_id").alias("total_assets")
    )
    return totals_df.join(peaks_df, "operator_id").withColumnRenamed(
        "peak", "peak_assets"
    )


def _filter_escalation_candidates(pieces_df: DataFrame) -> MeasuredFrame:
    """Per grid cell, keep tornado warnings issued during a thunderstorm warning, plus those thunderstorm warnings.

    No other warnings can be part of an escalation for an asset contained in that cell.
    """
    cell_window = Window.partitionBy("_cell")
    preceding_window = periods.so_far(cell_window.orderBy("issued", desc("is_tornado")))
    following_window = periods.so_far(cell_window.orderBy(desc("issued"), "is_tornado"))
    in_storm = col("issued") < expr("max(if(is_tornado, NULL, expired))").over(
        preceding_window
    )
    has_tornado = expr("min(if(is_tornado, issued, NULL))").over(
        following_window
    ) < col("expired")
    flagged_df = pieces_df.withColumn(
        "escalates", when(col("is_tornado"), in_storm).otherwise(has_tornado)
    )
    return measure(flagged_df.filter("escalates").drop("escalates"))


def warning_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find thunderstorm-to-tornado warning escalations for each asset, with the notice in minutes.

    Each asset's thunderstorm warnings are trimmed to non-overlapping intervals, with earlier warnings
    taking precedence. Each tornado warning is then compared only with the most recent interval.
    """
    sources = Sources(spark, data_dir)
    warnings_df = scope.warnings(sources).withColumn("is_tornado", expr(IS_TORNADO))
    valid_df = warnings_df.filter(
        f"if(is_tornado, issued IS NOT NULL, {HAS_VALID_PERIOD})"
    )
    index = index_shapes(
        valid_df.select("warning_id", "is_tornado", "issued", "expired", "geometry")
    )
    index = replace(
        index, local_pieces=_filter_escalation_candidates(index.pieces.frame)
    )
    assets_df = scope.assets(sources).select("asset_id", "geometry")
    pairs_df = intersecting_pairs(assets_df, index, "asset_id", exact_copies=True)
    effective_start = periods.takes_over_at(
        "asset_id", "issued", expr("if(is_tornado, NULL, expired)"), "warning_id"
    )
    intervals_df = pairs_df.withColumn(
        "since", when(col("is_tornado"), col("issued")).otherwise(effective_start)
    )
    asset_window = periods.so_far(
        Window.partitionBy("asset_id").orderBy("since", "is_tornado")
    )
    latest_storm = last(
        expr("if(is_tornado, NULL, (warning_id, issued, expired))"), ignorenulls=True
    ).over(asset_window)
    return (
        intervals_df.filter("is_tornado OR since < expired")
        .withColumn("storm", latest_storm)
        .filter("is_tornado AND storm.issued < issued AND issued < storm.expired")
        .select(
            "asset_id",
            col("warning_id").alias("tornado_id"),
            col("storm.warning_id").alias("thunderstorm_id"),
            minutes_between("storm.issued", "issued").alias("notice_minutes"),
        )
    )


def watch_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active watches intersecting each warning at issuance, and compute lead time from the earliest."""
    sources = Sources(spark, data_dir)
    watches_df = scope.get_latest_versions(
        scope.select_warnings(sources["weather_warnings"], year=None, significance="A")
    )
    watch_slots_df = scope.explode_time_slots(
        watches_df.withColumnRenamed("warning_id", "watch_id"), "watch_id"
    )
    warnings_df = scope.warnings(sources).select(
        "warning_id",
        "warning_type",
        col("issued").alias("warned_at"),
        time_slot("issued").alias("slot"),
        "geometry",
    )
    coverage_df = aggregate_matches(
        warnings_df,
        index_shapes(watch_slots_df, BOUNDARY_GRID),
        "warning_id",
        count("watch_id").alias("watches"),
        expr("min((issued, watch_id)) FILTER (WHERE watch_id IS NOT NULL) AS first"),
        where=scope.in_force_at("warned_at"),
        on=["slot"],
        many_points=False,
    )
    return coverage_df.select(
        "warning_id",
        "warning_type",
        "watches",
        col("first.watch_id").alias("first_watch_id"),
        minutes_between("first.issued", "warned_at").alias("lead_minutes"),
    )

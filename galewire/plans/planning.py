"""Maintenance and budget planning jobs: asset segmentation and next year's exposure forecast."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    format_string,
    lit,
    max_by,
    monotonically_increasing_id,
    month,
    sequence,
    try_divide,
    when,
    year,
)

from galewire.functions.times import utc_date
from galewire.operators.sizing import checkpoint, measure
from galewire.operators.spatial_join import index_shapes, intersecting_pairs
from galewire.plans import scope
from galewire.plans.scope import IS_THUNDERSTORM, IS_TORNADO, count_where
from galewire.session import run_concurrently
from galewire.sources.tables import Sources

SEGMENTS = 5
_SEGMENT_SEEDS = (1, 2)

# Exponential decay factor: the weight of each year relative to the following year.
YEARLY_DECAY = 0.7
# Years with less than this fraction of the latest year's exposures are treated as incomplete.
COMPLETENESS_THRESHOLD = 0.5
# Warning count at which state and national seasonality are weighted equally.
SEASON_PRIOR_WARNINGS = 200


def assign_segments(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Add a ``segment`` column by running k-means on the standardized features.

    Rows with identical features form one weighted point. Fits several seeds and uses the lowest-cost model.
    """
    stat_exprs = {
        f"{name}_{stat}": expr(f"{stat}({name})")
        for name in feature_cols
        for stat in ("avg", "stddev_pop")
    }
    measured = measure(df, **stat_exprs)
    means, stddevs = (
        {name: measured.figures[f"{name}_{stat}"] for name in feature_cols}
        for stat in ("avg", "stddev_pop")
    )
    scaled_cols = {
        f"_scaled_{name}": (col(name) - (means[name] or 0.0)) / (stddevs[name] or 1.0)
        for name in feature_cols
    }
    assembler = VectorAssembler(inputCols=list(scaled_cols), outputCol="features")

    weighted_points = measure(measured.frame.groupBy(*feature_cols).count())
    if weighted_points.rows < 2:
        return measured.frame.withColumn("segment", lit(0))
    training_df = assembler.transform(weighted_points.frame.withColumns(scaled_cols))
    make_kmeans = partial(
        KMeans,
        k=SEGMENTS,
        maxIter=100,
        tol=1e-3,
        weightCol="count",
        predictionCol="segment",
    )
    models = run_concurrently(
        df.sparkSession,
        *(partial(make_kmeans(seed=seed).fit, training_df) for seed in _SEGMENT_SEEDS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        assembler.transform(measured.frame.withColumns(scaled_cols))
    ).select(*df.columns, "segment")


def asset_exposure_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exposed assets into segments by warning frequency and severity."""
    pairs = scope.build_national_pairs(
        Sources(spark, data_dir), "warning_type", "wind_tag", "hail_tag"
    )
    profiles = pairs.groupBy("asset_id").agg(
        count_where(IS_THUNDERSTORM, "sv_exposures"),
        count_where(IS_TORNADO, "tornado_exposures"),
        *(
            expr(f"coalesce(max(nanvl({tag}, NULL)), 0) AS max_{tag}")
            for tag in ("wind_tag", "hail_tag")
        ),
    )
    return assign_segments(profiles, profiles.columns[1:])


def build_monthly_history(sources: Sources, last_year: int) -> DataFrame:
    """Count ``exposures`` and distinct ``warnings`` by state, asset class, and issue ``year`` and ``month``."""
    issue_date = utc_date("issued")
    dated_warnings = scope.warnings(sources, year=None).withColumns(
        {"year": year(issue_date), "month": month(issue_date)}
    )
    # Each product has one row and is only counted, so a numeric surrogate key can replace its long ID.
    surrogate_key = monotonically_increasing_id().alias("warning")
    past_warnings = dated_warnings.filter(col("year") <= last_year).select(
        surrogate_key, "year", "month", "geometry"
    )
    assets = scope.assets(sources).select(
        "asset_id", "asset_class", "asset_geometry", "geometry"
    )
    warning_index, assets_by_state = run_concurrently(
        sources.spark,
        lambda: index_shapes(past_warnings),
        lambda: scope.materialize_assets_by_state(
            assets, scope.build_state_index(sources)
        ),
    )
    return (
        intersecting_pairs(
            assets_by_state.drop("asset_geometry"),
            warning_index,
            ["asset_id", "state_code"],
            exact_copies=True,
        )
        .groupBy("state_code", "asset_class", "year", "month")
        .agg(count("*").alias("exposures"), count_distinct("warning").alias("warnings"))
    )


def _estimate_national_baseline(history: DataFrame, last_year: int) -> DataFrame:
    """Return the decay-weighted mean of yearly exposure totals, excluding incomplete years."""
    yearly_totals = history.groupBy("year").agg(F.sum("exposures").alias("total"))
    complete_years = yearly_totals.filter(
        col("total")
        >= COMPLETENESS_THRESHOLD * yearly_totals.agg(max_by("total", "year")).scalar()
    )
    weight = F.pow(lit(YEARLY_DECAY), last_year - col("year"))
    return complete_years.agg(F.sum(col("total") * weight) / F.sum(weight))


def forecast_next_year(history: DataFrame, last_year: int) -> DataFrame:
    """Forecast monthly exposures in the year after ``last_year`` for each state and asset class in ``history``.

    Older years may be incomplete, so their totals are unreliable but their proportions are still useful.
    The forecast multiplies the national yearly baseline by the historical share of the state and class
    and by the month's seasonal share. For states with few warnings, seasonality shrinks toward the national pattern.
    """
    series_keys = ["state_code", "asset_class"]
    month_spine = (
        history.select(*series_keys)
        .distinct()
        .withColumn("month", explode(sequence(lit(1), lit(12))))
    )
    weighted_exposures = F.sum(
        col("exposures") * F.pow(lit(YEARLY_DECAY), last_year - col("year"))
    )
    monthly_totals = (
        history.unionByName(month_spine, allowMissingColumns=True)
        .groupBy(*series_keys, "month")
        .agg(
            weighted_exposures.alias("weight"),
            F.sum("warnings").alias("warnings"),
            F.sum(when(col("year") == last_year, col("exposures"))).alias(
                "last_year_exposures"
            ),
        )
        .fillna(0)
    )
    national_cols = {
        "all_weight": history.agg(weighted_exposures).scalar(),
        "level": _estimate_national_baseline(history, last_year).scalar(),
    }

    def sum_over(column: str, *partition_cols: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*partition_cols))

    state_seasonality = try_divide(
        sum_over("weight", "state_code", "month"), sum_over("weight", "state_code")
    )
    national_seasonality = try_divide(sum_over("weight", "month"), "all_weight")
    state_weight = sum_over("warnings", *series_keys) / (
        sum_over("warnings", *series_keys) + SEASON_PRIOR_WARNINGS
    )
    yearly_forecast = col("level") * try_divide(
        sum_over("weight", *series_keys), "all_weight"
    )
    monthly_forecast = yearly_forecast * (
        state_weight * state_seasonality + (1 - state_weight) * national_seasonality
    )
    return monthly_totals.withColumns(national_cols).select(
        *series_keys,
        format_string(f"{last_year + 1}-%02d", "month").alias("forecast_month"),
        coalesce(monthly_forecast, lit(0.0)).alias("forecast_exposures"),
        "last_year_exposures",
    )


def seasonal_exposure_forecast(
    spark: SparkSession, data_dir: str, last_year: int = scope.YEAR
) -> DataFrame:
    """Forecast next year's monthly exposures per state and asset class, for crew and budget planning."""
    return forecast_next_year(
        checkpoint(build_monthly_history(Sources(spark, data_dir), last_year)),
        last_year,
    )

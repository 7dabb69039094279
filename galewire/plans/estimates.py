"""Approximate reports that trade a known error for less compute: sketches, quantiles, samples and a coarse screen."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from galewire.functions.pieces import Grid
from galewire.functions.times import utc_month
from galewire.operators.skew import broadcast_or_salted_join
from galewire.operators.spatial_join import (
    HAS_SHAPE,
    PARTNER,
    index_shapes,
    aggregate_matches,
)
from galewire.plans import scope
from galewire.plans.national_reports import (
    count_exposed_by_warning_type,
    count_exposures_by_state,
)
from galewire.session import new_working_folder
from galewire.sources.tables import Sources

# 2 ** 14 registers: at most 16 kB per sketch, and a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
SAMPLE_SHARE = 0.05
SAMPLE_FLOOR = 400
SAMPLE_SEED = 2026
SCREEN_TOLERANCE = 0.01


def write_asset_sketches(sources: Sources, folder: str) -> None:
    """Write the exposure count and a HyperLogLog sketch of the exposed assets, per asset class and month."""
    warnings = (
        scope.warnings(sources)
        .filter("issued IS NOT NULL")
        .withColumn("issued_month", utc_month("issued"))
    )
    pairs = scope.exposure_pairs(
        scope.assets(sources), warnings, "asset_class", "issued_month"
    )
    summaries = pairs.groupBy("asset_class", "issued_month").agg(
        count("*").alias("exposures"),
        hll_sketch_agg("asset_id", HLL_LG_CONFIG_K).alias("sketch"),
    )
    summaries.write.parquet(folder, "overwrite")


def approx_exposed_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct exposed assets per month and to date, using only the stored sketches."""
    folder = new_working_folder(spark, "asset_sketches")
    write_asset_sketches(Sources(spark, data_dir), folder)
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("asset_class").orderBy("issued_month")
    )
    estimates = {
        "month_assets": hll_sketch_estimate("sketch"),
        "assets_to_date": hll_sketch_estimate(cumulative_sketch),
    }
    return spark.read.parquet(folder).withColumns(estimates).drop("sketch")


def approx_exposure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of exposures per asset in each state, to set review thresholds."""
    quantiles = percentile_approx(
        "exposures", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        count_exposures_by_state(Sources(spark, data_dir))
        .groupBy("state_code", "asset_class")
        .agg(
            count("*").alias("total_assets"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def sampled_exposure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the national exposure rates from a sample stratified by asset class, without running the full join.

    Assets are sampled by a hash of their id, so duplicates are kept or dropped together and the sample is deterministic.
    """
    sources = Sources(spark, data_dir)
    population = scope.assets(sources)
    totals = population.groupBy("asset_class").agg(
        count_distinct("asset_id").alias("population")
    )
    uniform_hash = xxhash64(lit(SAMPLE_SEED), "asset_id") / 2.0**64 + 0.5
    sample_fraction = greatest(lit(SAMPLE_SHARE), SAMPLE_FLOOR / col("population"))
    sample = broadcast_or_salted_join(population, totals, "asset_class").filter(
        uniform_hash <= sample_fraction
    )
    counts = scope.count_exposures_per_asset(
        sample, scope.warnings(sources), "asset_class", "population"
    )
    return count_exposed_by_warning_type(
        counts, "asset_class", "population"
    ).selectExpr(
        "asset_class",
        "warning_type",
        "population AS total_assets",
        "total_assets AS sampled_assets",
        "100 * exposed_assets / total_assets AS estimated_pct",
    )


def coarse_exposure_screen(
    spark: SparkSession, data_dir: str, tolerance: float = SCREEN_TOLERANCE
) -> DataFrame:
    """Count each asset's candidate warnings without running exact edge tests.

    A warning counts if it shares a grid square with the asset. There are no false negatives, and
    false positives are at most ``tolerance`` degrees away, the upper bound on the square's diagonal.
    """
    sources = Sources(spark, data_dir)
    grid = Grid.with_squares_under(tolerance / math.sqrt(2))
    index = index_shapes(scope.warnings(sources).select("geometry"), grid, exact=False)
    assets = scope.assets(sources).select("asset_id", "asset_class", "geometry")
    aggregates = count(PARTNER).alias("possible_warnings"), F.max(HAS_SHAPE).alias(
        "has_shape"
    )
    counts = aggregate_matches(
        assets, index, "asset_id", *aggregates, exact_copies=True
    )
    return counts.filter("has_shape").drop("has_shape")

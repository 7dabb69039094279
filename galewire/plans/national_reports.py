"""National exposure reports by state, county, month and map tile, plus unmatched assets and warnings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    month,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from galewire.functions.places import tile_x, tile_y
from galewire.functions.ratios import percentage
from galewire.functions.times import utc_date, utc_month
from galewire.operators.sizing import checkpoint, repartition_if_small
from galewire.operators.spatial_join import (
    HAS_SHAPE,
    PARTNER,
    index_shapes,
    intersecting_pairs,
    aggregate_matches,
)
from galewire.plans import scope
from galewire.plans.scope import IS_TORNADO, count_where
from galewire.sources.catalog import read_table, replace_table, new_working_table
from galewire.sources.tables import Sources

TOP_ASSETS = 10
HEATMAP_ZOOMS = (6, 9, 12)
CUBE_DIMENSIONS = ("issued_month", "asset_class", "warning_type")
ROLLUP_LABEL = "ALL"
_MONTH_LABEL = "if(month = 0, year, format_string('%s-%02d', year, month))"


def count_exposures_by_area(sources: Sources, areas_df: DataFrame) -> DataFrame:
    """Return one row per asset and intersecting area, with the asset's total ``exposures`` and ``tornado_exposures``.

    Areas and warnings share one spatial index, so the assets are read, decoded and joined only once.
    """
    area_cols = areas_df.drop("geometry").columns
    warnings_df = scope.warnings(sources).selectExpr(
        f"{IS_TORNADO} AS is_tornado", "geometry"
    )
    index = index_shapes(
        warnings_df.unionByName(
            repartition_if_small(areas_df), allowMissingColumns=True
        )
    )
    assets_df = scope.assets(sources).select("asset_id", "asset_class", "geometry")
    matches_df = intersecting_pairs(assets_df, index, "asset_id", exact_copies=True)
    partial_counts_df = matches_df.groupBy(
        "asset_id", "asset_class", *area_cols, isnull("is_tornado").alias("is_area")
    ).agg(
        count("is_tornado").alias("exposures"),
        count_where("is_tornado", "tornado_exposures"),
    )
    totals = {
        name: F.sum(name).over(Window.partitionBy("asset_id"))
        for name in ("exposures", "tornado_exposures")
    }
    return partial_counts_df.withColumns(totals).filter("is_area").drop("is_area")


def count_exposures_by_state(sources: Sources) -> DataFrame:
    states_df = scope.states(sources).filter("state_code IS NOT NULL")
    return count_exposures_by_area(sources, states_df.select("state_code", "geometry"))


def count_exposed_by_warning_type(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate per-asset counts into ``total_assets`` and ``exposed_assets`` per group and warning type."""
    totals_df = counts_df.groupBy(*group_cols).agg(
        count("*").alias("total_assets"),
        count_where("exposures > tornado_exposures", "thunderstorm"),
        count_where("tornado_exposures > 0", "tornado"),
    )
    unpivoted_df = totals_df.selectExpr(
        "*",
        "stack(2, 'SV', thunderstorm, 'TO', tornado) AS (warning_type, exposed_assets)",
    )
    return unpivoted_df.select(
        *group_cols, "warning_type", "total_assets", "exposed_assets"
    )


def state_exposure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of assets exposed per state, asset class and warning type."""
    counts_df = count_exposed_by_warning_type(
        count_exposures_by_state(Sources(spark, data_dir)), "state_code", "asset_class"
    )
    return counts_df.withColumn(
        "exposure_pct", percentage("exposed_assets", "total_assets")
    )


def top_exposed_assets_per_state(
    spark: SparkSession, data_dir: str, top_n: int = TOP_ASSETS
) -> DataFrame:
    """Return the ``top_n`` assets by exposure count for each state and asset class.

    Spark applies the rank limit in every task before the shuffle, which limits the cost of skew toward one state.
    """
    exposed_df = count_exposures_by_state(Sources(spark, data_dir)).filter(
        "exposures > 0"
    )
    order_cols = [desc("exposures"), desc("tornado_exposures"), "asset_id"]
    rank = row_number().over(
        Window.partitionBy("state_code", "asset_class").orderBy(*order_cols)
    )
    ranked_df = exposed_df.withColumn("exposure_rank", rank).filter(
        col("exposure_rank") <= top_n
    )
    return ranked_df.selectExpr(
        "state_code",
        "asset_class",
        "exposure_rank",
        "asset_id",
        "exposures AS total_exposures",
        "tornado_exposures",
    )


def county_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up exposure to county, state and national levels, counting each asset once per area."""
    sources = Sources(spark, data_dir)
    asset_areas_df = count_exposures_by_area(
        sources, scope.select_counties(sources)
    ).selectExpr(
        "stack(3, 'county', county_id, 'state', state_code, 'nation', 'US') AS (area_level, area_id)",
        "asset_id",
        "exposures",
        "tornado_exposures",
    )
    return (
        asset_areas_df.filter("area_id IS NOT NULL")
        .distinct()
        .groupBy("area_level", "area_id")
        .agg(
            count("*").alias("total_assets"),
            count_where("exposures > 0", "exposed_assets"),
            count_where("tornado_exposures > 0", "tornado_assets"),
            F.sum("exposures").alias("exposures"),
        )
    )


def unexposed_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets that intersect no warning, with a ``reason`` that flags those without usable geometry."""
    sources = Sources(spark, data_dir)
    counts_df = aggregate_matches(
        scope.assets(sources).select(
            "asset_id", "asset_class", "operator_id", "geometry"
        ),
        index_shapes(scope.warnings(sources).select("geometry")),
        "asset_id",
        count(PARTNER).alias("exposures"),
        expr(f"if(max({HAS_SHAPE}), 'not_warned', 'shapeless') AS reason"),
        exact_copies=True,
    )
    return counts_df.filter("exposures = 0").drop("exposures")


def warnings_without_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings that intersect a state but no asset. These explain mismatched totals and suggest coverage gaps."""
    sources = Sources(spark, data_dir)
    warnings_df = checkpoint(
        scope.warnings(sources).select(
            "warning_id", "warning_type", "issued", "geometry"
        )
    )
    matched_ids_df = (
        scope.exposure_pairs(scope.assets(sources), warnings_df, "warning_id")
        .select("warning_id")
        .distinct()
    )
    unmatched_df = warnings_df.join(matched_ids_df, "warning_id", "anti")
    state_codes = array_join(sort_array(collect_set("state_code")), ",").alias(
        "state_codes"
    )
    warning_states_df = scope.join_warnings_to_areas(
        unmatched_df, scope.states(sources).select("state_code", "geometry")
    )
    return warning_states_df.groupBy("warning_id", "warning_type", "issued").agg(
        state_codes
    )


def _expand_grouping_sets(df: DataFrame, *dimensions: str) -> DataFrame:
    """Replicate each row for every grouping set of ``dimensions``, labeling rolled-up dimensions ``ALL``."""
    for dimension in dimensions:
        df = df.withColumn(dimension, explode(array(dimension, lit(ROLLUP_LABEL))))
    return df


def _compute_asset_metrics(pairs_df: DataFrame) -> DataFrame:
    """Compute the cube's ``exposed_assets`` and ``emergency_assets``. The caller must sum the rows for class ``ALL``."""
    warning_types = [*scope.WARNING_TYPES, ROLLUP_LABEL]
    group_cols = ["issued_month", "asset_class"]
    # Pairs from other years also count as month 0 of the product year. An asset's row for the product year
    # then covers all time, which avoids a second shuffle to aggregate across years.
    periods_expr = (
        f"stack(2, year, month, nullif('{scope.YEAR}', year), 0) AS (year, month)"
    )
    periods_df = pairs_df.selectExpr(
        "asset_id", "asset_class", "warning_type", "emergency", periods_expr
    ).filter("year IS NOT NULL")
    # Build two bitmasks per warning type, with one bit per month: one for all exposures, one for emergencies.
    masks = {
        f"{name}_{kind}": f"bit_or(if(warning_type = '{name}'{extra_predicate}, shiftleft(1, month), 0))"
        for name in scope.WARNING_TYPES
        for kind, extra_predicate in (("any", ""), ("emergency", " AND emergency"))
    }
    for kind in ("any", "emergency"):
        masks[f"{ROLLUP_LABEL}_{kind}"] = " | ".join(
            masks[f"{name}_{kind}"] for name in scope.WARNING_TYPES
        )
    asset_year_cols = ["asset_id", "asset_class", "year"]
    yearly_df = periods_df.groupBy(*asset_year_cols).agg(
        *(expr(mask).alias(name) for name, mask in masks.items())
    )
    monthly_df = yearly_df.selectExpr("*", "explode(sequence(0, 12)) AS month")
    is_all_time = f"year = '{scope.YEAR}' AND month = 0"
    month_mask = f"if({is_all_time}, -1, shiftleft(1, month))"
    asset_counts = {
        name: expr(f"count_if(({name} & {month_mask}) != 0)") for name in masks
    }
    counts = array(
        *(
            struct(
                lit(name),
                asset_counts[f"{name}_any"],
                asset_counts[f"{name}_emergency"],
            )
            for name in warning_types
        )
    )
    per_class_df = monthly_df.groupBy("year", "month", "asset_class").agg(
        counts.alias("counts")
    )
    per_class_df = per_class_df.withColumn(
        "issued_month", expr(f"if({is_all_time}, '{ROLLUP_LABEL}', {_MONTH_LABEL})")
    )
    metrics_df = per_class_df.select(
        *group_cols,
        inline("counts").alias("warning_type", "exposed_assets", "emergency_assets"),
    )
    return _expand_grouping_sets(metrics_df.filter("exposed_assets > 0"), "asset_class")


def _compute_warning_metrics(pairs_df: DataFrame) -> DataFrame:
    """Compute each warning's contribution to the cube's ``exposures`` and ``distinct_warnings``.

    A warning has one month and one type, so after pivoting on asset class it appears at most once per cube cell.
    """
    warning_cols = ["warning", "year", "month", "warning_type"]
    class_counts = (
        count_where(f"asset_class = '{name}'", name) for name in scope.ASSET_CLASSES
    )
    per_warning_df = pairs_df.groupBy(*warning_cols).agg(
        *class_counts, count("*").alias(ROLLUP_LABEL)
    )
    per_class_df = per_warning_df.unpivot(
        warning_cols, None, "asset_class", "exposures"
    ).filter("exposures > 0")
    metrics_df = per_class_df.withColumn("issued_month", expr(_MONTH_LABEL)).selectExpr(
        *CUBE_DIMENSIONS,
        "exposures",
        "bigint(warning IS NOT NULL) AS distinct_warnings",
    )
    return _expand_grouping_sets(metrics_df, "issued_month", "warning_type")


def build_dashboard_cube(sources: Sources) -> DataFrame:
    """Build a cube of exact metrics by month, asset class and warning type, with ``ALL`` for rolled-up dimensions.

    A native cube with distinct counts would replicate every pair dozens of times. Instead, pairs are
    pre-aggregated per asset and per warning, and only those much smaller results are expanded. Each
    aggregation recomputes the join, which is cheaper than persisting or shuffling the pairs.
    """
    month_label = coalesce(utc_month("issued"), lit("unknown"))
    warnings_df = scope.warnings(sources).withColumns(
        {"issued_month": month_label, "emergency": expr("is_emergency <=> true")}
    )
    # A missing issue date is encoded as month 0 of the year "unknown".
    month_number = coalesce(month(utc_date("issued")), lit(0))
    warnings_df = warnings_df.withColumns(
        {"year": regexp_replace("issued_month", r"-\d\d$", ""), "month": month_number}
    )
    # Each product has one row and is only counted, so a numeric surrogate key can replace its long ID.
    keyed_warnings_df = warnings_df.withColumn(
        "warning", when(isnotnull("warning_id"), monotonically_increasing_id())
    )
    pair_cols = ("asset_class", "warning", "warning_type", "emergency", "year", "month")
    pairs_df = scope.exposure_pairs(
        scope.assets(sources), keyed_warnings_df, *pair_cols
    )
    metrics_df = _compute_asset_metrics(pairs_df).unionByName(
        _compute_warning_metrics(pairs_df), allowMissingColumns=True
    )
    metric_cols = (
        "exposures",
        "exposed_assets",
        "distinct_warnings",
        "emergency_assets",
    )
    return metrics_df.groupBy(*CUBE_DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def exposure_dashboard_cube(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Overwrite the dashboard table with the exposure cube and return it."""
    table = table or new_working_table(spark, "exposure_dashboard")
    replace_table(build_dashboard_cube(Sources(spark, data_dir)), table)
    return read_table(spark, table)


def exposure_heatmap_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assets and exposures per web map tile at three zoom levels, rolling up from the highest zoom."""
    sources = Sources(spark, data_dir)
    max_zoom = max(HEATMAP_ZOOMS)
    in_bounds_df = scope.with_first_vertex(scope.assets(sources)).filter(
        "x >= -180 AND x < 180 AND abs(y) <= 85"
    )
    tiled_assets_df = in_bounds_df.selectExpr(
        "*",
        f"floor({tile_x('x', str(max_zoom))}) AS tile_x",
        f"floor({tile_y('y', str(max_zoom))}) AS tile_y",
    )
    metrics = {
        "total_assets": count("*"),
        "exposed_assets": count_if(col("exposures") > 0),
        "exposures": F.sum("exposures"),
        "tornado_exposures": F.sum("tornado_exposures"),
    }
    counts_df = scope.count_exposures_per_asset(
        tiled_assets_df, scope.warnings(sources), "tile_x", "tile_y"
    )
    tiles_df = counts_df.groupBy("tile_x", "tile_y").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    per_zoom_df = tiles_df.withColumn("zoom", explode(lit(list(HEATMAP_ZOOMS))))
    tile_coords = (
        expr(f"int(shiftright({axis}, {max_zoom} - zoom)) AS {axis}")
        for axis in ("tile_x", "tile_y")
    )
    return per_zoom_df.groupBy("zoom", *tile_coords).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )

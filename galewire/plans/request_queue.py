"""Process a queue of exposure requests with a single shared spatial join.

Assets with the same class and set of intersecting states (the same ``kind``) match the same requests.
Each distinct warning geometry is therefore joined once and its exposures are pre-aggregated by kind.
Each request then sums the counts for its own geometries and kinds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    col,
    collect_set,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    to_json,
    unhex,
)

from galewire.operators.sizing import (
    MeasuredFrame,
    checkpoint,
    measure,
    repartition_if_small,
)
from galewire.operators.skew import broadcast_or_salted_join
from galewire.operators.spatial_join import (
    ShapeIndex,
    index_shapes,
    intersecting_pairs,
    intersecting_pairs_with_duplicates,
)
from galewire.plans import scope
from galewire.plans.requests import validate_requests
from galewire.session import run_concurrently, new_working_folder
from galewire.sources.tables import Sources


def _explode_combinations(requests: DataFrame, **array_cols: str) -> MeasuredFrame:
    """Explode arrays into one row per request and distinct value combination. Keywords name the output columns."""
    for output_col, array_col in array_cols.items():
        requests = requests.withColumn(output_col, explode(array_distinct(array_col)))
    return measure(
        requests.select(
            "request_id", col("analysis_year").alias("vtec_year"), *array_cols
        )
    )


def _filter_requested_rows(
    df: DataFrame, request_filters: MeasuredFrame, *join_keys: str
) -> DataFrame:
    return broadcast_or_salted_join(
        df,
        request_filters.viewed_as(request_filters.frame.select(*join_keys).distinct()),
        join_keys,
        "semi",
    )


def _get_request_warnings(
    sources: Sources, requests: DataFrame, state_index: ShapeIndex
) -> DataFrame:
    """Return one row per request and matching warning, with the ``geometry`` and its hash, ``shape``."""
    request_filters = _explode_combinations(
        requests, state_code="regions", warning_type="warning_types"
    )
    archive = scope.as_warnings(sources["weather_warnings"]).filter("sig = 'W'")
    warnings_by_state = scope.with_state_codes(
        _filter_requested_rows(archive, request_filters, "vtec_year", "warning_type"),
        state_index,
    )
    matched_df = broadcast_or_salted_join(
        warnings_by_state, request_filters, ["vtec_year", "state_code", "warning_type"]
    )
    latest_df = scope.get_latest_versions(
        matched_df.select("request_id", *archive.columns), within=["request_id"]
    )
    return checkpoint(
        latest_df.select(
            "request_id", unhex(sha2("geometry", 256)).alias("shape"), "geometry"
        )
    )


def _group_assets_by_kind(
    sources: Sources, requests: DataFrame, state_index: ShapeIndex
) -> tuple[DataFrame, MeasuredFrame]:
    """Return distinct assets with a surrogate key and ``kind``, and ``regional_assets`` counts per request and kind."""
    request_filters = _explode_combinations(
        requests, state_code="regions", asset_class="asset_classes"
    )
    power_assets = scope.assets(sources, None).select(
        "asset_id", "asset_class", "asset_geometry", "geometry"
    )
    assets_with_states = (
        intersecting_pairs_with_duplicates(
            _filter_requested_rows(power_assets, request_filters, "asset_class"),
            state_index,
            "asset_id",
        )
        .repartition("asset_id")
        .groupBy("asset_id", "asset_class", col("asset_geometry").alias("geometry"))
        .agg(sort_array(collect_set("state_code")).alias("states"))
        .select(
            monotonically_increasing_id().alias("asset"),
            "asset_class",
            "states",
            "geometry",
        )
    )
    assets = checkpoint(
        assets_with_states.withColumn(
            "kind", to_json(array_prepend("states", col("asset_class")))
        )
    )
    kind_counts = assets.groupBy("kind", "asset_class", "states").agg(
        count("*").alias("regional_assets")
    )
    request_kinds = broadcast_or_salted_join(
        kind_counts.withColumn("state_code", explode("states")),
        request_filters,
        ["state_code", "asset_class"],
    )
    return assets, measure(
        request_kinds.select("request_id", "kind", "regional_assets").distinct()
    )


def summarize_requests(
    sources: Sources, requests: DataFrame, rejects_path: str
) -> DataFrame:
    """Compute the batch job's summary for each valid request and write invalid requests to ``rejects_path``."""
    validated_df = checkpoint(validate_requests(requests, scope.states(sources)))
    invalid_df = validated_df.filter("status != 'ok'").selectExpr(
        "request_id", "status AS reason", "bad_codes"
    )
    invalid_df.write.parquet(rejects_path, "overwrite")

    valid_df = validated_df.filter("status = 'ok'")
    state_index = scope.build_state_index(sources)
    request_warnings, (assets, request_kinds) = run_concurrently(
        sources.spark,
        lambda: _get_request_warnings(sources, valid_df, state_index),
        lambda: _group_assets_by_kind(sources, valid_df, state_index),
    )
    warning_index = index_shapes(
        repartition_if_small(request_warnings.drop("request_id"), "shape").distinct()
    )
    pairs = intersecting_pairs(
        assets.drop("asset_class", "states"), warning_index, "asset", unique=True
    )
    pair_counts = pairs.groupBy("shape", "kind").agg(count("*").alias("exposures"))
    request_pair_counts = broadcast_or_salted_join(
        pair_counts, request_warnings.drop("geometry"), "shape", costly_left=True
    )
    exposures_by_kind = request_pair_counts.groupBy("request_id", "kind").agg(
        F.sum("exposures").alias("exposures")
    )
    exposures = exposures_by_kind.join(
        request_kinds.frame, ["request_id", "kind"], "semi"
    )

    metrics_df = valid_df.select("request_id", size("regions").alias("regions"))
    for partial_df in (
        request_warnings.selectExpr("request_id", "1 AS regional_warnings"),
        request_kinds.frame,
        exposures,
    ):
        metrics_df = metrics_df.unionByName(partial_df, allowMissingColumns=True)
    metric_cols = ("regional_warnings", "regional_assets", "exposures")
    sum_exprs = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols)
    return metrics_df.groupBy("request_id").agg(
        F.max("regions").alias("regions"), *sum_exprs
    )


def run_request_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regions, warnings, assets and exposures for every valid request in the queue."""
    sources = Sources(spark, data_dir)
    return summarize_requests(
        sources, sources["run_requests"], new_working_folder(spark, "rejected_requests")
    )

"""Tests that jobs minimize asset shuffles and move only the pairs and IDs they need."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from galewire.operators.failures import ROOT, find_disconnected_nodes
from galewire.operators.sizing import BROADCAST_BYTES_CONF
from galewire.operators.spatial_join import PARTNER, index_shapes
from galewire.plans import (
    asset_updates,
    estimates,
    national_reports,
    planning,
    request_queue,
    scope,
    timelines,
)
from galewire.plans.exposure_job import PAIR_COLUMNS
from galewire.sources.tables import COLUMNS, Sources, to_ddl_schema
from tests.compare import assert_rows_equal, get_executed_plan
from tests.shapes import box, line, point
from tests.test_scaling import day, max_shuffle_rows

TOWERS, STORMS = 300, 30
TOWN_ASSETS = [*(f"tower {n}" for n in range(TOWERS)), "short line"]
ASSETS = [*TOWN_ASSETS, "long line"]
PAIRS = [
    *((asset, f"storm {n}") for asset in ASSETS for n in range(STORMS)),
    *(
        (asset, tornado)
        for asset in ASSETS
        for tornado in ("during", "at the start", "at the end")
    ),
    ("long line", "far away"),
]


@pytest.fixture(scope="module")
def state_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic state with one town and a long line extending beyond it. Every asset row is duplicated."""
    geometries = [point(0.02 + n / 4000, 0.05) for n in range(TOWERS)]
    geometries += [line((0.03, 0.03), (0.04, 0.04)), line((0.05, 0.06), (0.9, 0.06))]
    assets = [
        {
            "id": asset_id,
            "subtype": "power",
            "class": "power_line" if "line" in asset_id else "power_tower",
            "geometry": geometry,
        }
        for asset_id, geometry in zip(ASSETS, geometries)
    ]

    def make_warning(
        product_id: str,
        phenom: str,
        start_day: float,
        geometry: bytes = box(0.01, 0.01, 0.12, 0.12),
    ) -> dict:
        times = {
            "vtec_year": 2026,
            "issued": day(start_day),
            "updated_at": day(start_day),
            "expired": day(start_day + 0.5),
        }
        return {
            "product_id": product_id,
            "phenom": phenom,
            "sig": "W",
            "geometry": geometry,
            **times,
        }

    state = {
        "id": "state",
        "country": "US",
        "region": "US-IL",
        "subtype": "region",
        "admin_level": 1,
        "class": "land",
    }
    tables = {
        "infrastructure": assets * 2,
        "weather_warnings": [
            *(make_warning(f"storm {n}", "SV", n) for n in range(STORMS)),
            make_warning("during", "TO", 1.25),
            make_warning("at the start", "TO", 2),
            make_warning("at the end", "TO", 3.5),
            make_warning("far away", "TO", 4.25, box(0.8, 0.01, 0.85, 0.1)),
        ],
        "division_areas": [{**state, "geometry": box(0.005, 0.005, 1, 0.2)}],
        "run_requests": [
            {
                "request_id": 1,
                "regions": "US-IL",
                "output_table": "catalog.database.exposure",
            }
        ],
    }
    data_dir = tmp_path_factory.mktemp("state")
    for table_name, rows in tables.items():
        spark.createDataFrame(rows, to_ddl_schema(COLUMNS[table_name])).write.parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame that is checkpointed during a test."""
    captured_dfs, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    return captured_dfs


def get_point_subplan(df: DataFrame) -> str:
    """Return the part of the physical plan between point decoding and the sort-merge join."""
    plan = get_executed_plan(df)
    return plan[: plan.index("ArrowEvalPython")].rsplit("SortMergeJoin", 1)[1]


def get_executed_operators(df: DataFrame) -> list:
    """Return the operators of an executed plan. Operators below a reused exchange are listed once."""
    operators = [df._jdf.queryExecution().executedPlan()]
    for op in operators:
        if op.nodeName() == "AdaptiveSparkPlan":
            operators.append(op.executedPlan())
        elif op.nodeName().endswith("QueryStage"):
            operators.append(op.plan())
        else:
            operators += map(op.children().apply, range(op.children().size()))
    return operators


def total(dfs: list[DataFrame], operator_prefix: str, metric_name: str) -> int:
    """Sum a Spark SQL metric over operators matching a name prefix. The plans must already have been executed."""
    operators = (
        op
        for df in dfs
        for op in get_executed_operators(df)
        if op.nodeName().startswith(operator_prefix)
    )
    return sum(op.metrics().apply(metric_name).value() for op in operators)


def test_points_are_deduplicated_and_joined_in_one_shuffle(
    spark, state_dir, no_broadcast, large_inputs
):
    pairs_df = scope.build_national_pairs(Sources(spark, state_dir), "warning_id")
    assert get_point_subplan(pairs_df).count("Exchange hashpartitioning") == 1
    assert_rows_equal(pairs_df, PAIRS)


def test_failure_scenarios_skip_unaffected_regions(spark, checkpointed):
    edges = [(f"feed {n}", ROOT, f"near {n}") for n in range(20)]
    edges += [(f"spur {n}", f"near {n}", f"far {n}") for n in range(20)]
    disconnected_df = find_disconnected_nodes(
        spark.createDataFrame(edges, "edge string, src string, dst string"),
        spark.createDataFrame(
            [(f"no {edge}", edge) for edge, _, _ in edges],
            "scenario string, edge string",
        ),
    )
    disconnections = (("feed", "near"), ("feed", "far"), ("spur", "far"))
    assert_rows_equal(
        disconnected_df,
        [
            (f"no {edge} {n}", f"{node} {n}")
            for n in range(20)
            for edge, node in disconnections
        ],
    )
    assert max(df.count() for df in checkpointed) <= 2 * len(edges)


def test_monthly_history_avoids_reshuffling_points_and_checkpointing_warning_ids(
    spark, state_dir, checkpointed
):
    history_df = planning.build_monthly_history(Sources(spark, state_dir), 2026)
    warning_count = STORMS + 3
    expected_counts = [
        ("power_tower", TOWERS * warning_count, warning_count),
        ("power_line", 2 * warning_count + 1, warning_count + 1),
    ]
    assert_rows_equal(
        history_df.select("asset_class", "exposures", "warnings"), expected_counts
    )
    (state_assets_df,) = (df for df in checkpointed if "asset_id" in df.columns)
    assert max_shuffle_rows(state_assets_df) < TOWERS / 10
    assert not any("warning_id" in df.columns for df in checkpointed)


def test_requests_count_distinct_assets_without_checkpointing_asset_ids(
    spark, state_dir, checkpointed
):
    assert_rows_equal(
        request_queue.run_request_summaries(spark, state_dir),
        [(1, 1, STORMS + 4, len(ASSETS), len(PAIRS))],
    )
    assert not any("asset_id" in df.columns for df in checkpointed)


@pytest.mark.parametrize("shuffled", [False, True])
def test_only_escalation_candidates_are_shuffled(
    spark, state_dir, request, large_inputs, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    escalations_df = timelines.warning_escalations(spark, state_dir)
    assert max_shuffle_rows(escalations_df) < len(PAIRS) / 10
    town_escalations = [(asset, "during", "storm 1", 360.0) for asset in ASSETS]
    assert_rows_equal(
        escalations_df, [*town_escalations, ("long line", "far away", "storm 4", 360.0)]
    )


def test_approx_exposed_assets_sorts_points_once(
    spark, state_dir, no_broadcast, large_inputs, monkeypatch
):
    joined_dfs = []
    original_join = scope.exposure_pairs
    monkeypatch.setattr(
        scope,
        "exposure_pairs",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    actual_rows = estimates.approx_exposed_assets(spark, state_dir).collect()
    assert sum(row.exposures for row in actual_rows) == len(PAIRS)
    assert get_point_subplan(joined_dfs[0]).count("Sort [") == 1


def test_unexposed_assets_sorts_points_once(
    spark, state_dir, no_broadcast, large_inputs
):
    unexposed_df = national_reports.unexposed_assets(spark, state_dir)
    assert get_point_subplan(unexposed_df).count("Sort [") == 1
    assert_rows_equal(unexposed_df, [])


def test_full_exposure_rows_shuffle_points_and_line_pairs_once(
    spark, state_dir, no_broadcast, large_inputs
):
    sources = Sources(spark, state_dir)
    warning_index = index_shapes(
        scope.select_with_geometry(scope.warnings(sources), PAIR_COLUMNS)
    )
    pairs_df = asset_updates.build_exposure_rows(
        sources["infrastructure"], warning_index
    )
    assert_rows_equal(
        [(row.asset_id, row.warning_id) for row in pairs_df.collect()], PAIRS
    )
    assert get_point_subplan(pairs_df).count("Exchange hashpartitioning") == 1
    shuffle_schemas = [
        set(op.schema().names())
        for op in get_executed_operators(pairs_df)
        if op.nodeName() == "ShuffleQueryStage"
    ]
    assert (
        sum({"asset_id", "warning_id"} <= columns for columns in shuffle_schemas) == 1
    )
    assert sum("_own_x" in columns for columns in shuffle_schemas) == 2


def test_refresh_shuffles_only_warnings_near_changed_assets(
    spark, state_dir, settings, monkeypatch, tmp_path
):
    settings({BROADCAST_BYTES_CONF: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    sources = Sources(spark, state_dir)
    table = asset_updates.exposure_by_asset_table(spark, str(tmp_path))
    change = {
        "change_id": 1,
        "change_type": "added",
        "changed_at": day(0),
        "subtype": "power",
        "class": "power_tower",
    }
    changes_df = spark.createDataFrame(
        [{**change, "id": "new", "geometry": point(0.82, 0.05)}],
        to_ddl_schema(COLUMNS["infrastructure_changes"]),
    )
    merged_dfs = []
    monkeypatch.setattr(
        table, "merge", lambda version, rows, cleared: merged_dfs.append(rows)
    )
    asset_updates.refresh_exposure(
        table,
        changes_df,
        index_shapes(scope.select_with_geometry(scope.warnings(sources), PAIR_COLUMNS)),
    )
    assert [(row.asset_id, row.warning_id) for row in merged_dfs[0].collect()] == [
        ("new", "far away")
    ]
    assert 0 < total(merged_dfs, "Exchange", "shuffleRecordsWritten") < STORMS


def test_cube_shuffles_assets_and_warnings_once_after_join(
    spark, state_dir, no_broadcast, large_inputs
):
    cube_df = national_reports.build_dashboard_cube(Sources(spark, state_dir))
    assert (
        "ALL",
        "ALL",
        "ALL",
        len(PAIRS),
        len(ASSETS),
        STORMS + 4,
        0,
    ) in cube_df.collect()
    shuffle_schemas = [
        set(op.schema().names())
        for op in get_executed_operators(cube_df)
        if op.nodeName() == "ShuffleQueryStage"
    ]
    post_join_schemas = [
        columns
        for columns in shuffle_schemas
        if not columns & {"_cell", "_right__cell", PARTNER}
    ]
    assert sum("asset_id" in columns for columns in post_join_schemas) == 1
    assert sum("warning" in columns for columns in post_join_schemas) == 1
    assert not any("warning_id" in columns for columns in shuffle_schemas)

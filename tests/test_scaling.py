"""Scalability tests: asset-warning pairs far outnumber the inputs, so jobs must not shuffle, sort or buffer them."""

from __future__ import annotations

import re
import tracemalloc
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from galewire.functions.pieces import Grid, make_tessellate_udf
from galewire.operators.distinct import distinct_pairs
from galewire.operators.sizing import BROADCAST_BYTES_CONF
from galewire.operators.spatial_join import index_shapes, intersecting_pairs
from galewire.plans import (
    impact_areas,
    national_reports,
    scope,
)
from galewire.sources.catalog import read_table, replace_table, new_working_table
from galewire.sources.files import Location
from galewire.sources.tables import COLUMNS, Sources, to_ddl_schema
from galewire.sources.versioned import PairTable
from tests.compare import assert_rows_equal, get_executed_plan
from tests.made_up import utc
from tests.shapes import box, line, point

ASSETS, WARNINGS = 150, 100
PAIRS = ASSETS * WARNINGS


def day(offset: float):
    return utc(2026, 5, 1) + timedelta(days=offset)


@pytest.fixture(scope="module")
def town_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic town with daily warnings. Its first asset has daily ratings and an outage every other day."""
    tower = {"subtype": "power", "class": "power_tower", "operator_id": 1}
    warning = {
        "vtec_year": 2026,
        "phenom": "SV",
        "sig": "W",
        "windtag": 60.0,
        "geometry": box(0.01, 0.01, 0.12, 0.12),
    }
    town = {
        "id": "town",
        "country": "US",
        "subtype": "locality",
        "class": "land",
        "geometry": warning["geometry"],
    }
    tables = {
        "infrastructure": [
            {**tower, "id": f"a{n}", "geometry": point(0.02 + n / 2000, 0.05)}
            for n in range(ASSETS)
        ],
        "weather_warnings": [
            {
                **warning,
                "product_id": f"w{n}",
                "issued": day(n),
                "updated_at": day(n),
                "expired": day(n + 0.5),
            }
            for n in range(WARNINGS)
        ],
        "asset_criticality": [
            {
                "rating_id": n,
                "asset_id": "a0",
                "valid_from": day(n),
                "tier": 1,
                "customers_served": n,
            }
            for n in range(1, WARNINGS)
        ],
        "outage_reports": [
            {"outage_id": n, "asset_id": "a0", "started_at": day(n)}
            for n in range(0, WARNINGS, 2)
        ],
        "division_areas": [town],
    }
    data_dir = tmp_path_factory.mktemp("town")
    for name, rows in tables.items():
        spark.createDataFrame(rows, to_ddl_schema(COLUMNS[name])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def max_shuffle_rows(df: DataFrame) -> float:
    """Execute the DataFrame and return the maximum row count written by any shuffle stage."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return max(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([^,)]+)", plan)))


def assert_cut_memory_bounded(tessellate) -> None:
    shapes = [box(0.01, 0.01, 0.5, 0.5), None, point(3, 4)]
    tracemalloc.start()
    try:
        actual = tessellate(pa.array(shapes * 3000))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < actual.nbytes + 40e6
    assert actual.equals(pa.concat_arrays([tessellate(pa.array(shapes))] * 3000))


@pytest.mark.parametrize("unique", [False, True])
def test_pairs_of_single_cell_shapes_are_not_shuffled(
    spark, town_dir, no_broadcast, unique
):
    # All lines end near the warnings' western edge, but only every other line touches it.
    lines = [
        (n, line((0.002, 0.05), (0.0099 if n % 2 else 0.01, 0.06)))
        for n in range(2 * ASSETS)
    ]
    index = index_shapes(
        scope.warnings(Sources(spark, town_dir)).select("warning_id", "geometry")
    )
    pairs = intersecting_pairs(
        spark.createDataFrame(lines, "id int, geometry binary"),
        index,
        "id",
        unique=unique,
    )
    assert max_shuffle_rows(pairs) < PAIRS / 10
    assert sorted(pairs.collect()) == sorted(
        (n, f"w{w}") for n in range(0, 2 * ASSETS, 2) for w in range(WARNINGS)
    )


def make_repeated_geometries(spark) -> DataFrame:
    """Generate 300 incompressible dummy geometries of 16 kB (4.8 MB total), each repeated in 40 consecutive rows."""
    outline_expr = "unhex(array_join(transform(sequence(1, 500), part -> sha2(concat(id, ' ', part), 256)), ''))"
    outlines = spark.range(300, numPartitions=1).selectExpr(
        "int(id % 2) AS year", f"{outline_expr} AS outline"
    )
    return outlines.selectExpr("explode(sequence(1, 40)) AS warning", "outline", "year")


def test_impact_areas_aggregate_pairs_before_shuffle(spark, town_dir, no_broadcast):
    areas = impact_areas.sql_warning_impact_areas(spark, town_dir).select(
        "area_id", "area_assets", "exposed_assets"
    )
    assert max_shuffle_rows(areas) < PAIRS / 10
    assert_rows_equal(areas, [("town", ASSETS, ASSETS)] * WARNINGS)


def test_superseded_rows_are_found_without_full_table_shuffle(
    spark, settings, tmp_path
):
    table = PairTable(spark, str(tmp_path), "asset bigint, pair bigint", ["asset"])
    table.replace(0, spark.range(PAIRS).selectExpr("id div 2 AS asset", "id AS pair"))
    table.merge(1, spark.range(300).selectExpr("id * 20 AS asset", "-id AS pair"))
    settings({BROADCAST_BYTES_CONF: 2300})
    superseded = table.superseded(1)
    assert max_shuffle_rows(superseded) < PAIRS / 4
    assert_rows_equal(
        superseded,
        [(asset, 2 * asset + pair) for asset in range(0, 6000, 20) for pair in (0, 1)],
    )


def test_distinct_pairs_are_shuffled_as_arrays(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 170})
    df = spark.range(PAIRS).selectExpr(
        "string(nullif(id div 100, 3)) AS asset", "nullif(id % 80, 0) AS storm"
    )
    pairs = distinct_pairs(df, "asset", "storm")
    assert max_shuffle_rows(pairs) < PAIRS / 10
    assert sorted(pairs.collect(), key=str) == sorted(
        df.filter("storm IS NOT NULL").distinct().collect(), key=str
    )


def test_cube_shuffles_each_asset_once_per_year_and_once_for_total(
    spark, town_dir, no_broadcast
):
    cube = national_reports.build_dashboard_cube(Sources(spark, town_dir))
    assert max_shuffle_rows(cube.select("exposed_assets")) <= 3 * ASSETS
    warnings_per_month = {
        "2026-05": 31,
        "2026-06": 30,
        "2026-07": 31,
        "2026-08": 8,
        "ALL": WARNINGS,
    }
    expected = [
        (month, "ALL", "SV", count * ASSETS, ASSETS, count, 0)
        for month, count in warnings_per_month.items()
    ]
    assert_rows_equal(
        cube.filter("asset_class = 'ALL' AND warning_type = 'SV'"), expected
    )


def test_tessellating_full_batch_uses_bounded_memory(spark):
    assert_cut_memory_bounded(make_tessellate_udf(Grid(4), for_points=True).func)


def test_catalog_table_stores_repeated_geometries_once(spark):
    table = new_working_table(spark, "outlines")
    replace_table(make_repeated_geometries(spark), table)
    assert (
        sum(
            Location(spark, file).size()
            for file in read_table(spark, table).inputFiles()
        )
        < 6e6
    )
    assert read_table(spark, table).count() == 12_000


def test_decoded_assets_are_not_sorted_before_shuffle(spark, town_dir, large_inputs):
    plan = get_executed_plan(national_reports.unexposed_assets(spark, town_dir))
    assert (
        "Sort"
        not in plan[: plan.index("ArrowEvalPython")].rsplit(
            "Exchange hashpartitioning", 1
        )[1]
    )

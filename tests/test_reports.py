"""Check reports with exact results against a brute-force implementation or the equivalent SQL in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pytest

from galewire.plans import discovery, state_reports
from galewire.reports import all_reports
from galewire.sources.tables import COLUMNS
from tests.compare import RESULT_COLUMNS, assert_rows_equal, collect_rows
from tests.expected import Expected
from tests.made_up import write_tables

REPORTS = all_reports()
REPORT_SQL = {
    "warning_inventory": discovery.WARNING_INVENTORY_SQL,
    "division_levels": discovery.DIVISION_LEVELS_SQL,
    "division_sample": discovery.DIVISION_SAMPLE_SQL,
    "region_list": discovery.REGION_LIST_SQL,
    "latest_warning_per_product": discovery.LATEST_WARNING_SQL,
    "selected_warnings": discovery.SELECTED_WARNINGS_SQL,
    "selected_assets": discovery.SELECTED_ASSETS_SQL,
}
# Sort key for each report with ordered output.
SORT_KEYS = {
    "asset_profile": lambda row: -row[-1],
    "state_warning_counts": lambda row: -row[-1],
    "tornado_characteristics": lambda row: -row[-1],
    "exposure_summary": lambda row: row[:2],
    "exposure_rate": lambda row: row[:2],
    "frequency_summary": lambda row: row[0],
    "observed_asset_counts": lambda row: row[0],
}


@pytest.fixture(scope="module")
def results(request, spark, made_up_dir) -> Iterator[dict[str, Future]]:
    """Run the selected reports concurrently, since each uses only about one core on this small dataset."""

    def run_report(name: str) -> tuple[list, list]:
        df = REPORTS[name](spark, made_up_dir)
        return df.dtypes, collect_rows(df.drop("run_timestamp"))

    tests = (item for item in request.session.items if "results" in item.fixturenames)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_report, name)
            for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
def test_report_has_expected_schema(name, results):
    assert results[name].result()[0] == RESULT_COLUMNS[name]


def test_state_report_job_applies_filter_arguments(spark, made_up_dir):
    filters = (2025, ("SV", "TO", "FF"), ("power_line", "substation", "power_pole"))
    reference = Expected(made_up_dir, (["US-IN"], *filters))
    expected = []
    for name in (report.__name__ for report in state_reports.REPORTS):
        for row in getattr(reference, name)():
            fields = [
                (*column, value) for column, value in zip(RESULT_COLUMNS[name], row)
            ]
            dimensions = [
                value for _, dtype, value in fields if dtype in ("string", "boolean")
            ]
            group_keys = [
                {True: "true", False: "false"}.get(dimension, dimension)
                for dimension in (*dimensions, None, None, None)
            ][:3]
            metrics = (
                (column, value)
                for column, dtype, value in fields
                if dtype not in ("string", "boolean")
            )
            expected += [
                (name, *group_keys, column, None if value is None else float(value))
                for column, value in metrics
            ]
    assert_rows_equal(
        state_reports.state_report_job(spark, made_up_dir, "US-IN", *filters), expected
    )
    assert state_reports.state_report_job(spark, made_up_dir, "US-QQ").collect() == []


@pytest.mark.parametrize(
    "name", ["exposure_job", "features_by_division", "warning_state_area_shares"]
)
def test_report_is_exact_for_high_vertex_count_boundaries(name, spark, sample_dir):
    assert_rows_equal(
        REPORTS[name](spark, sample_dir).drop("run_timestamp"),
        getattr(Expected(sample_dir), name)(),
    )


@pytest.mark.parametrize("folder", ["made_up_dir", "sample_dir"])
@pytest.mark.parametrize("name", REPORT_SQL)
def test_report_matches_duckdb_sql(name, folder, spark, request):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for table in COLUMNS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(REPORT_SQL[name])
        actual = REPORTS[name](spark, data_dir)
        assert actual.columns == expected.columns
        actual_rows = collect_rows(actual)
        expected_rows = expected.fetchall()
    assert_rows_equal(actual_rows, expected_rows)
    if name in (
        "warning_inventory",
        "division_levels",
        "division_sample",
        "region_list",
    ):
        assert [row[0] for row in actual_rows] == [row[0] for row in expected_rows]

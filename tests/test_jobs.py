"""Tests for operational job behavior: validation, reruns, restarts, quarantining and reporting."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from galewire.cli import main
from galewire.operators.spatial_join import index_shapes
from galewire.plans import scope
from galewire.plans.asset_updates import (
    InfrastructureTable,
    exposure_by_asset_table,
    build_exposure_rows,
    refresh_exposure,
)
from galewire.plans.explorer import load_features
from galewire.plans.exposure_job import (
    PAIR_COLUMNS,
    run_exposure_job,
    materialize_exposure,
)
from galewire.plans.quality import ingest_source
from galewire.plans.request_queue import summarize_requests
from galewire.sources.catalog import read_table
from galewire.streaming.dashboard import HourlyCounts
from galewire.streaming.feeds import process_available_data, read_feed
from galewire.streaming.outages import OutageMatches
from tests.compare import (
    assert_rows_equal,
    assert_geo_metadata_matches,
    read_folder_contents,
)
from tests.expected import Expected, asset_values, pairs, power, warning_values

TABLE = "spark_catalog.storm_season.exposure"


@pytest.fixture
def command(spark, made_up_dir, capsys):
    def run_cli(*args) -> dict:
        main([*map(str, args), "--data-dir", made_up_dir])
        return json.loads(capsys.readouterr().out)

    return run_cli


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({"regions": " , "}, "one region"),
        ({"warning_types": ""}, "one warning type"),
        ({"asset_classes": ","}, "one asset class"),
        ({"year": 1999}, "from 2000 to 2100"),
        ({"year": "2101"}, "from 2000 to 2100"),
        ({"regions": "US-IL,US-IN,US-IL"}, r"\['US-IL'\]"),
        ({"regions": "US-XI,US-QQ"}, r"\['US-QQ', 'US-XI'\]"),
        ({"output_table": "storms.exposure"}, "catalog.database.table"),
    ],
)
def test_invalid_arguments_raise_descriptive_errors(sources, arguments, message):
    with pytest.raises(ValueError, match=message):
        run_exposure_job(sources, **{"regions": "US-IL", **arguments})


def test_cli_exits_with_validation_error(command, capsys):
    with pytest.raises(SystemExit, match="2"):
        command("exposure", "--regions", "US-QQ")
    assert "US-QQ" in capsys.readouterr().err


def test_rerun_overwrites_exposure_table_and_event_export_reads_it(
    spark, command, expected, tmp_path
):
    command("exposure", "--regions", "US-MI", "--year", 2025, "--output-table", TABLE)
    options = (
        "--warning-types",
        "TO,FF",
        "--asset-classes",
        "substation, power_pole",
        "--output-table",
        TABLE,
    )
    report = command("exposure", "--regions", " US-IN, ,US-IL ", *options)
    warnings, assets, expected_pairs = expected.run(
        ["US-IN", "US-IL"], 2026, ["TO", "FF"], ["substation", "power_pole"]
    )
    counts = [
        report[name]
        for name in ("regions", "regional_warnings", "regional_assets", "exposures")
    ]
    assert counts == [2, len(warnings), len(assets), len(expected_pairs)]
    assert list(report["seconds"]) == ["validate", "filter", "join", "write", "total"]
    stored_df = read_table(spark, TABLE)
    assert stored_df.select("run_timestamp").distinct().count() == 1
    assert_rows_equal(
        stored_df.drop("run_timestamp"),
        [
            ("US-IN,US-IL", 2026, *asset_values(a), *warning_values(w))
            for a, w in expected_pairs
        ],
    )

    (top_warning_id, substation_count), *_ = Counter(
        w.product_id for a, w in expected_pairs if a.kind == "substation"
    ).most_common()
    for warning_id, feature_counts in (
        (top_warning_id, [1, substation_count]),
        ("no such event", [0, 0]),
    ):
        report = command(
            "event",
            "--exposure",
            TABLE,
            "--warning-id",
            warning_id,
            "--output",
            tmp_path,
        )
        files = {
            name: (tmp_path / name).read_bytes()
            for name in ("warning.geojson", "grid_assets.geojson")
        }
        assert [
            len(json.loads(content)["features"]) for content in files.values()
        ] == feature_counts
        assert report["features_per_file"] == dict(zip(files, feature_counts))
        assert report["bytes_per_file"] == {
            name: len(content) for name, content in files.items()
        }
        assert report["assets_per_class"] == {
            "power_line": 0,
            "substation": feature_counts[1],
        }


def test_tornado_layers_report_counts_and_are_overwritten_by_empty_results(
    spark, command, expected, tmp_path
):
    expected_counts = Counter(
        row[7] or row[0] for row in expected.observed_tornado_map_layers()
    )
    assert command("layers", "--output", tmp_path) == expected_counts
    assert command("layers", "--output", tmp_path, "--year", 2001) == dict.fromkeys(
        expected_counts, 0
    )
    for layer in ("warnings", "grid_assets"):
        assert spark.read.parquet(str(tmp_path / layer)).isEmpty()
        assert_geo_metadata_matches(tmp_path / layer)


@pytest.mark.parametrize("name", ["layers", "state"])
def test_unknown_state_exits_without_writing_output(command, capsys, tmp_path, name):
    with pytest.raises(SystemExit, match="2"):
        command(name, "--state", "US-QQ", "--output", tmp_path)
    assert "US-QQ" in capsys.readouterr().err and not list(tmp_path.iterdir())


def test_unknown_and_ambiguous_state_codes_are_logged(sources, caplog):
    materialize_exposure(sources, ["US-IL", "US-QQ", "US-XI"])
    assert "{'US-QQ': 0, 'US-XI': 2}" in caplog.text


def test_state_command_applies_options_and_overwrites_reports(
    spark, command, made_up_dir, tmp_path
):
    spark.range(3).write.parquet(f"{tmp_path}/exposure_rate")
    options = (
        "--state",
        "US-IN",
        "--year",
        2025,
        "--warning-types",
        "FF, TO",
        "--asset-classes",
        "substation",
    )
    report = command("state", *options, "--output", tmp_path)
    expected_rows = Expected(
        made_up_dir, (["US-IN"], 2025, ["FF", "TO"], ["substation"])
    ).exposure_rate()
    assert report["exposure_rate"] == len(expected_rows) > 0 and len(report) == 8
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/exposure_rate"), expected_rows)


def test_report_command_saves_named_report(command, tmp_path):
    assert (
        command("report", "division_sample", "--output", tmp_path / "sample")["rows"]
        == 5
    )


def test_history_skips_completed_years_and_rerun_rewrites_only_its_partition(
    command, tmp_path
):
    assert command("history", "--output", tmp_path, "--stop-after", 1) == {
        "years": [2024]
    }
    assert command("history", "--output", tmp_path, "--per-commit", 1) == {
        "years": [2025, 2026]
    }
    files_before = read_folder_contents(tmp_path)
    command("history", "--output", tmp_path, "--rerun", 2025)
    assert {
        path.parent.name
        for path in files_before.keys() ^ read_folder_contents(tmp_path).keys()
    } == {"analysis_year=2025"}


def test_ingest_quarantines_raw_bytes_and_is_idempotent(
    spark, sources, expected, tmp_path
):
    for _ in range(2):
        ingest_source(sources, "infrastructure", str(tmp_path))
    statuses = [
        row[2] for row in expected.source_ingest() if row[0] == "infrastructure"
    ]
    expected_rows = [
        (row.id, row.geometry, status)
        for row, status in zip(expected.features, statuses)
    ]
    for outcome in ("usable", "quarantine"):
        stored_df = spark.read.parquet(
            f"{tmp_path}/infrastructure/outcome={outcome}"
        ).select("id", "geometry", "status")
        assert_rows_equal(
            stored_df,
            [row for row in expected_rows if (row[2] == "ok") == (outcome == "usable")],
        )


def test_invalid_geojson_files_are_quarantined_with_reason(spark, sources, tmp_path):
    load_features(sources["geojson_files"], str(tmp_path))
    quarantined_rows = spark.read.parquet(str(tmp_path)).collect()
    assert all(row.file_path.startswith("broken") for row in quarantined_rows)
    reason_counts = Counter(row.reason for row in quarantined_rows)
    assert reason_counts == {
        "no_content": 1,
        "malformed": 7,
        "not_a_feature_collection": 1,
        "no_features_array": 2,
    }


def test_invalid_requests_are_quarantined_with_reason(
    spark, sources, expected, tmp_path
):
    invalid_requests = [
        row[:2] for row in expected.run_request_validation() if row[1] != "ok"
    ]
    summarize_requests(sources, sources["run_requests"], str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("request_id", "reason"),
        invalid_requests,
    )


def test_change_feed_upsert_is_order_independent_and_idempotent(
    spark, sources, expected, tmp_path
):
    changes_df = sources["infrastructure_changes"]
    table = InfrastructureTable(spark, str(tmp_path))
    table.load(sources["infrastructure"])
    assert table.apply(changes_df.filter("change_id >= 70")) > 0
    assert table.apply(changes_df.filter("change_id < 70")) > 0
    assert table.apply(changes_df) == 0
    assert_rows_equal(
        table.read().select("id", "geometry", "change_id"),
        [(r[0], *r[-2:]) for r in expected.infrastructure_upsert()],
    )
    geometry_errors = {
        c.change_id: "unreadable_geometry"
        for c in expected.changes
        if c.geometry is not None and not c.shape.kind
    }
    change_type_errors = {
        c.change_id: "unknown_change_type"
        for c in expected.changes
        if c.change_type in ("Changed", None)
    }
    assert_rows_equal(
        table.quarantine.read().select("change_id", "reason"),
        (geometry_errors | change_type_errors).items(),
    )


@pytest.mark.parametrize("first_half", ["change_id < 70", "change_id >= 70"])
def test_incremental_refresh_matches_full_rebuild(
    spark, sources, expected, tmp_path, first_half
):
    table = exposure_by_asset_table(spark, str(tmp_path))
    warning_index = index_shapes(
        scope.select_with_geometry(scope.warnings(sources), PAIR_COLUMNS)
    )
    table.replace(0, build_exposure_rows(sources["infrastructure"], warning_index))
    for predicate in (first_half, f"NOT {first_half}"):
        refresh_exposure(
            table, sources["infrastructure_changes"].filter(predicate), warning_index
        )
    expected_pairs = pairs(power(expected.changed_features), expected.warnings)
    assert_rows_equal(
        table.read(),
        [(*asset_values(a), *warning_values(w)) for a, w in expected_pairs],
    )


def test_hourly_counts_are_idempotent_on_batch_replay(
    spark, sources, expected, tmp_path
):
    class FailingHourlyCounts(HourlyCounts):
        def _store(self, changes_df, batch_id):
            super()._store(changes_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up failure before the progress is saved")

    sources["weather_warnings"].repartition(3).write.parquet(f"{tmp_path}/feed")
    feed_df = read_feed(spark, "weather_warnings", f"{tmp_path}/feed", 1)
    with pytest.raises(Exception, match="made-up failure"):
        process_available_data(
            FailingHourlyCounts(sources, str(tmp_path)).writer(feed_df)
        )
    job = HourlyCounts(sources, str(tmp_path))
    process_available_data(job.writer(feed_df))
    assert_rows_equal(job.read(), expected.stream_state_warning_hours())


def test_outage_matches_recover_from_persisted_assets_and_state(
    spark, sources, expected, tmp_path
):
    tables = ("outage_reports", "weather_warnings")
    for table in tables:
        sources[table].repartition(2).write.parquet(f"{tmp_path}/{table}")
    feeds = [read_feed(spark, table, f"{tmp_path}/{table}", 1) for table in tables]
    process_available_data(
        OutageMatches(sources["infrastructure"], str(tmp_path)).writer(*feeds)
    )
    # Simulate a crash after the last batch is written but before it is recorded in the commit log.
    for commit_file in (tmp_path / "progress" / "commits").glob("*1*"):
        commit_file.unlink()
    job = OutageMatches(sources["infrastructure"].limit(0), str(tmp_path))
    process_available_data(job.writer(*feeds))
    assert_rows_equal(job.read(), expected.stream_outage_warning_match())
    assert job.shapes.count() == len({row.id for row in expected.features})
    assert "RocksDB" in (tmp_path / "progress" / "offsets" / "1").read_text()

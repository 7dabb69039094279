"""Command-line interface: ``python -m galewire COMMAND``. Each command prints a JSON summary."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from dataclasses import asdict

from galewire.plans import backfills, events, map_exports, scope, state_reports
from galewire.plans.exposure_job import run_exposure_job
from galewire.plans.requests import DEFAULT_TABLE
from galewire.reports import all_reports
from galewire.session import build_session
from galewire.sources.catalog import read_table
from galewire.sources.tables import COLUMNS, Sources


def _run_exposure(sources: Sources, options: argparse.Namespace) -> dict:
    job_args = (
        options.regions,
        options.year,
        options.warning_types,
        options.asset_classes,
        options.output_table,
    )
    return asdict(run_exposure_job(sources, *job_args))


def _run_national(sources: Sources, options: argparse.Namespace) -> dict:
    batch_args = options.per_commit, options.stop_after
    return {
        "states": backfills.run_national_job(
            sources, options.output, options.year, *batch_args
        )
    }


def _run_history(sources: Sources, options: argparse.Namespace) -> dict:
    if options.rerun:
        backfills.store_years(sources, options.output, options.rerun)
        return {"years": options.rerun}
    return {
        "years": backfills.backfill_history(
            sources, options.output, options.per_commit, options.stop_after
        )
    }


def _run_layers(sources: Sources, options: argparse.Namespace) -> dict:
    return map_exports.write_tornado_layers(
        sources, options.output, options.state, options.year
    )


def _run_state(sources: Sources, options: argparse.Namespace) -> dict:
    filters = (
        options.state,
        options.year,
        options.warning_types,
        options.asset_classes,
    )
    report_dfs = state_reports.write_state_reports(sources, options.output, *filters)
    return {name: df.count() for name, df in report_dfs.items()}


def _run_event(sources: Sources, options: argparse.Namespace) -> dict:
    spark = sources.spark
    exposure_df = (
        spark.read.parquet(options.exposure)
        if "/" in options.exposure
        else read_table(spark, options.exposure)
    )
    return asdict(
        events.export_event(
            exposure_df, sources["weather_warnings"], options.output, options.warning_id
        )
    )


def _run_report(sources: Sources, options: argparse.Namespace) -> dict:
    all_reports()[options.name](sources.spark, options.data_dir).write.parquet(
        options.output
    )
    return {
        "report": options.name,
        "rows": sources.spark.read.parquet(options.output).count(),
    }


def _parse_list_arg(text: str) -> list[str]:
    if items := [item.strip() for item in text.split(",") if item.strip()]:
        return items
    raise argparse.ArgumentTypeError("name at least one")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="galewire", description="Severe-weather exposure of power infrastructure."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, description: str, output_help: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data-dir",
            required=handler is _run_report,
            help="folder with a NAME.parquet for each source",
        )
        if handler is not _run_report:
            for table in ("infrastructure", "weather_warnings", "division_areas"):
                subparser.add_argument(
                    f"--{table.replace('_', '-')}",
                    help="this source's table name or Parquet path",
                )
        if output_help:
            subparser.add_argument("--output", required=True, help=output_help)
        return subparser

    exposure = add_command(
        "exposure", _run_exposure, "Replace the exposure table for chosen states."
    )
    exposure.add_argument(
        "--regions",
        required=True,
        help="state codes with commas between them, such as US-IL,US-IN",
    )
    exposure.add_argument(
        "--year", help=f"the warnings' product year; {scope.YEAR} if not given"
    )
    exposure.add_argument(
        "--warning-types", help=f"{','.join(scope.WARNING_TYPES)} if not given"
    )
    exposure.add_argument(
        "--asset-classes", help=f"{','.join(scope.ASSET_CLASSES)} if not given"
    )
    exposure.add_argument("--output-table", help=f"{DEFAULT_TABLE} if not given")

    national = add_command(
        "national",
        _run_national,
        "Store every state's exposure, resuming earlier work.",
        "table folder",
    )
    history = add_command(
        "history",
        _run_history,
        "Store every year's exposure, resuming earlier work.",
        "table folder",
    )
    history.add_argument(
        "--rerun", type=int, nargs="+", metavar="YEAR", help="replace only these years"
    )
    layers = add_command(
        "layers",
        _run_layers,
        "Write a state's observed tornadoes as GeoParquet.",
        "folder for both layers",
    )
    state = add_command(
        "state",
        _run_state,
        "Replace all reports on one state.",
        "folder for the reports",
    )
    for flag, default in (
        ("--warning-types", scope.WARNING_TYPES),
        ("--asset-classes", scope.ASSET_CLASSES),
    ):
        state.add_argument(
            flag,
            type=_parse_list_arg,
            default=default,
            help=f"{','.join(default)} if not given",
        )
    for subparser in (layers, state):
        subparser.add_argument(
            "--state", default=scope.HOME_STATE, help="%(default)s if not given"
        )
    for subparser, batch_size in (
        (national, backfills.STATES_PER_COMMIT),
        (history, backfills.YEARS_PER_COMMIT),
    ):
        subparser.add_argument(
            "--per-commit",
            type=int,
            default=batch_size,
            metavar="N",
            help="partitions written at a time",
        )
        subparser.add_argument(
            "--stop-after",
            type=int,
            metavar="N",
            help="stop after this many partitions",
        )
    for subparser in (national, layers, state):
        subparser.add_argument("--year", type=int, default=scope.YEAR)

    event = add_command(
        "event",
        _run_event,
        "Export one warning and its grid assets as GeoJSON.",
        "folder for both files",
    )
    event.add_argument(
        "--exposure",
        default=DEFAULT_TABLE,
        help="the exposure table's name or Parquet path",
    )
    event.add_argument(
        "--warning-id",
        help="the observed tornado with the most grid assets if not given",
    )
    report = add_command(
        "report",
        _run_report,
        "Run any report and save its rows.",
        "a new folder for the Parquet files",
    )
    report.add_argument(
        "name",
        choices=sorted(all_reports()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    locations = {
        table: location
        for table in COLUMNS
        if (location := getattr(options, table, None))
    }
    try:
        print(
            json.dumps(
                options.run(
                    Sources(build_session(), options.data_dir, locations), options
                )
            )
        )
    except ValueError as exc:
        parser.exit(2, f"{parser.prog}: {exc}\n")

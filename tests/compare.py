"""Shared test helpers for comparing rows in any order and inspecting executed plans and output files."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.shapes import parse

_JSON_COLUMNS = ("feature", "geojson", "document")
# The expected column names and types for each report.
RESULT_COLUMNS = {
    report: [tuple(column.split()) for column in columns.split(", ")]
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    for report, columns in [line.split(": ")]
}


def canonical(value) -> str:
    """Return canonical JSON with normalized key order, number formatting and GeoJSON Feature order."""
    value = json.loads(
        value if isinstance(value, str) else json.dumps(value), parse_int=float
    )
    if "features" in value:
        value["features"] = sorted(map(canonical, value["features"]))
    return json.dumps(value, sort_keys=True)


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    columns = [
        (
            [value and canonical(value) for value in column.to_pylist()]
            if name in _JSON_COLUMNS
            else column.to_pylist()
        )
        for name, column in zip(table.column_names, table.columns)
    ]
    return list(zip(*columns))


def _order(row: tuple) -> tuple:
    utc_row = [
        value.astimezone(timezone.utc) if isinstance(value, datetime) else value
        for value in row
    ]
    return repr([value for value in utc_row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return found == wanted and isinstance(found, bool) == isinstance(wanted, bool)


def assert_rows_equal(
    found: DataFrame | Iterable[tuple], wanted: Iterable[tuple]
) -> None:
    found = sorted(
        collect_rows(found) if isinstance(found, DataFrame) else found, key=_order
    )
    wanted = sorted(map(tuple, wanted), key=_order)
    for actual_row, expected_row in zip(found, wanted):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, wanted {expected_row} ({len(found)} and {len(wanted)} rows)"
    assert len(found) == len(wanted)


def get_executed_plan(df: DataFrame, mode: str = "simple") -> str:
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
    return plan.split("== Initial Plan ==")[0]


def read_folder_contents(
    folder: Path, pattern: str = "**/*.parquet"
) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.glob(pattern)}


def assert_geo_metadata_matches(folder: Path) -> None:
    files = [path for path in folder.iterdir() if not path.name.startswith(".")]
    assert files
    for path in files:
        geo_metadata = json.loads(pq.read_metadata(path).metadata[b"geo"])
        column_metadata = geo_metadata["columns"][geo_metadata["primary_column"]]
        shapes = [
            parse(value)
            for value in pq.read_table(path)[geo_metadata["primary_column"]].to_pylist()
        ]
        axes = list(zip(*(vertex for shape in shapes for vertex in shape.vertices)))
        assert (geo_metadata["version"], column_metadata["encoding"]) == (
            "1.1.0",
            "WKB",
        )
        assert set(column_metadata["geometry_types"]) == {
            shape.kind for shape in shapes
        } - {None}
        assert column_metadata.get("bbox", []) == [*map(min, axes), *map(max, axes)]

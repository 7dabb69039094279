"""Edge-case tests for stored and aggregated exposure: null keys, duplicates, missing geometries and empty tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from galewire.operators.sizing import BROADCAST_BYTES_CONF
from galewire.plans.asset_updates import exposure_refresh_asset_changes
from galewire.plans.national_reports import exposure_dashboard_cube
from tests.compare import assert_rows_equal
from tests.made_up import utc, write_tables
from tests.shapes import box, line, point

WEST = box(0.01, 0.01, 0.1, 0.1)
EAST = box(0.51, 0.01, 0.6, 0.1)
MARCH, AUGUST = utc(2026, 3, 1), utc(2026, 8, 1)


def asset(
    asset_id: str | None, geometry: bytes | None, asset_class: str = "power_tower"
) -> dict:
    return {
        "id": asset_id,
        "subtype": "power",
        "class": asset_class,
        "geometry": geometry,
    }


def warning(
    product_id: str | None, geometry: bytes | None, issued: datetime | None, **overrides
) -> dict:
    defaults = {"vtec_year": 2026, "phenom": "SV", "sig": "W"}
    return {
        "product_id": product_id,
        "geometry": geometry,
        "issued": issued,
        "updated_at": issued,
        **defaults,
        **overrides,
    }


# Synthetic test data: every row is duplicated, and one geometry is deliberately truncated.
ASSETS = 2 * [
    asset("west", point(0.05, 0.05)),
    asset("east", point(0.55, 0.05)),
    asset("line", line((0.05, 0.06), (0.55, 0.06)), "power_line"),
    asset(None, point(0.05, 0.05)),
    asset("nowhere", None),
    asset("cut off", point(0.05, 0.05)[:-3]),
]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
        request.getfixturevalue("large_inputs")


@pytest.mark.parametrize(
    "limit", [0, 500, 10**6], ids=["nothing fits", "the cells fit", "the index fits"]
)
def test_refresh_handles_nulls_duplicates_and_invalid_geometries(
    spark, tmp_path, settings, limit
):
    settings({BROADCAST_BYTES_CONF: limit})
    changes = [
        ("changed", asset("west", point(0.6, 0.1))),
        ("changed", asset("east", None)),
        ("changed", asset("line", line((0.1, 0.06), (0.4, 0.06)), "power_line")),
        ("added", asset("", box(0.1, 0.1, 0.51, 0.2), "substation")),
        ("added", asset(None, point(0.55, 0.05))),
        ("removed", asset("unknown", None)),
        (None, asset("nowhere", point(0.05, 0.05))),
    ]
    change_rows = [
        {"change_id": n, "change_type": change_type, "changed_at": AUGUST, **row}
        for n, (change_type, row) in enumerate(changes)
    ]
    warning_rows = [
        warning("w", WEST, MARCH),
        warning("e", EAST, None),
        warning(None, box(0.3, 0.01, 0.35, 0.08), MARCH),
    ]
    tables = {
        "infrastructure": ASSETS,
        "weather_warnings": warning_rows * 2,
        "infrastructure_changes": change_rows * 2,
    }
    result_df = exposure_refresh_asset_changes(spark, write_tables(tables, tmp_path))
    lost_pairs = [("west", "w"), ("east", "e"), ("line", "e"), ("line", None)]
    gained_pairs = [("west", "e"), ("", "w"), ("", "e"), ("line", None)]
    assert_rows_equal(
        result_df.select("asset_id", "warning_id", "pair_change"),
        [
            *((*pair, "lost") for pair in lost_pairs),
            *((*pair, "gained") for pair in gained_pairs),
        ],
    )


def test_cube_handles_edge_case_rows_and_months_outside_analysis_year(
    spark, tmp_path, either_join
):
    warning_rows = [
        warning("", WEST, MARCH),
        warning(None, WEST, MARCH, phenom="TO"),
        warning("undated", WEST, None, is_emergency=True),
        warning("last year", EAST, utc(2025, 3, 1), phenom="TO", is_emergency=True),
        warning("next year", EAST, utc(2027, 1, 1), is_emergency=False),
        warning("withdrawn", None, AUGUST),
    ]
    data_dir = write_tables(
        {"infrastructure": ASSETS, "weather_warnings": warning_rows * 2}, tmp_path
    )
    cube_df = exposure_dashboard_cube(spark, data_dir)
    assert_rows_equal(
        cube_df.filter("asset_class = 'ALL'").drop("asset_class"),
        [
            *(("2025-03", warning_type, 2, 2, 1, 2) for warning_type in ("TO", "ALL")),
            *(("2027-01", warning_type, 2, 2, 1, 0) for warning_type in ("SV", "ALL")),
            *(("unknown", warning_type, 2, 2, 1, 2) for warning_type in ("SV", "ALL")),
            ("2026-03", "SV", 2, 2, 1, 0),
            # Pairs with a null warning ID count as exposures, but the distinct warning count excludes nulls.
            ("2026-03", "TO", 2, 2, 0, 0),
            ("2026-03", "ALL", 4, 2, 1, 0),
            ("ALL", "SV", 6, 3, 3, 2),
            ("ALL", "TO", 4, 3, 1, 2),
            ("ALL", "ALL", 10, 3, 4, 3),
        ],
    )
    assert_rows_equal(
        cube_df.filter("issued_month = 'ALL' AND warning_type = 'ALL'").drop(
            "issued_month", "warning_type"
        ),
        [("power_tower", 5, 2, 4, 2), ("power_line", 5, 1, 4, 1), ("ALL", 10, 3, 4, 3)],
    )

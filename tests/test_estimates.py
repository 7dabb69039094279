"""Tests that approximate reports stay within their error bounds and models perform well on held-out years."""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from datetime import timedelta
from functools import reduce

import numpy as np
import pandas as pd
import pytest
from galewire.plans import estimates, planning, spatial
from tests import made_up, shapes
from tests.compare import assert_rows_equal
from tests.expected import (
    ASSET_CLASSES,
    Expected,
    find_candidate_pairs,
    greatest,
    group_by,
    get_latest_versions,
    pairs,
    tornadoes_in,
)

MONTHLY_WEIGHTS = [1, 1, 3, 8, 12, 12, 8, 4, 2, 1, 1, 1]


def generate_storm_tables(stretch: int = 1) -> dict[str, list[dict]]:
    """Generate four synthetic years where outage probability depends on wind speed and repair time on the cause.

    ``stretch`` distorts the final (held-out) year's outages, which must not affect a trained model.
    """
    rng = random.Random(5)
    locations = [(rng.uniform(-90, -88), rng.uniform(40, 41)) for _ in range(2500)]
    assets = [
        {
            "id": f"asset {i}",
            "subtype": "power",
            "class": ASSET_CLASSES[i % 10 % 7 % 4],
            "geometry": shapes.point(*location),
        }
        for i, location in enumerate(locations)
    ]
    warnings, outages = [], []
    for year, warning_count in ((2023, 60), (2024, 120), (2025, 200), (2026, 200)):
        for i in range(warning_count):
            x, y, wind = (
                rng.triangular(-90, -88, -90),
                rng.uniform(40, 41),
                rng.choice([50, 50, 60, 60, 70, 80, 90]),
            )
            issued = made_up.utc(
                year, *rng.choices(range(1, 13), MONTHLY_WEIGHTS), 1
            ) + timedelta(hours=2 * i)
            codes = {
                "product_id": f"{year} {i}",
                "vtec_year": year,
                "phenom": rng.choice(["SV"] * 4 + ["TO"]),
                "sig": "W",
            }
            times = {"issued": issued, "expired": issued + timedelta(hours=1)}
            warnings.append(
                {
                    **codes,
                    **times,
                    "windtag": wind,
                    "geometry": shapes.box(x - 0.1, y - 0.1, x + 0.1, y + 0.1),
                }
            )
            for asset, (lon, lat) in zip(assets, locations):
                if (
                    abs(lon - x) < 0.1
                    and abs(lat - y) < 0.1
                    and rng.random() < 1 / (1 + math.exp(9.5 - wind / 10))
                ):
                    cause = rng.choice(["animal", "wind", "Debris"])
                    customers = rng.randrange(2000)
                    median_minutes = {"animal": 10, "wind": 40, "Debris": 90}[cause] * (
                        customers + 1
                    ) ** 0.2
                    duration_minutes = median_minutes * rng.lognormvariate(0, 0.3)
                    restored_at = issued + timedelta(
                        minutes=duration_minutes * (stretch if year == 2026 else 1)
                    )
                    report = {
                        "asset_id": asset["id"],
                        "cause": cause,
                        "customers_out": customers,
                    }
                    outages.append(
                        {
                            "outage_id": len(outages),
                            "started_at": issued,
                            "restored_at": restored_at,
                            **report,
                        }
                    )
    return {
        "infrastructure": assets,
        "weather_warnings": warnings,
        "outage_reports": [
            row
            for row in outages
            if row["started_at"].year < 2026 or row["outage_id"] % stretch == 0
        ],
        "division_areas": [
            made_up.state(code, shapes.box(x, 40, x + 1, 41))
            for code, x in (("US-IL", -90), ("US-IN", -89))
        ],
    }


@pytest.fixture(scope="module")
def stormy_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        generate_storm_tables(), tmp_path_factory.mktemp("stormy")
    )


@pytest.fixture(scope="module")
def distorted_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        generate_storm_tables(stretch=3), tmp_path_factory.mktemp("distorted")
    )


@pytest.fixture(scope="module")
def stormy(stormy_dir) -> Expected:
    return Expected(stormy_dir)


def test_approx_distinct_counts_are_within_tolerance(spark, stormy_dir, stormy):
    monthly_pairs = group_by(
        ((a, w) for a, w in stormy.pairs if w.issued),
        lambda pair: (pair[0].kind, f"{pair[1].issued:%Y-%m}"),
    )
    actual_rows = estimates.approx_exposed_assets(spark, stormy_dir).collect()
    assert_rows_equal(
        [row[:3] for row in actual_rows],
        [(*key, len(members)) for key, members in monthly_pairs.items()],
    )
    for asset_class, month, _, monthly_count, cumulative_count in actual_rows:
        keys_to_date = [
            key for key in monthly_pairs if key[0] == asset_class and key[1] <= month
        ]
        assert monthly_count == pytest.approx(
            len({a.id for a, _ in monthly_pairs[asset_class, month]}), rel=0.05, abs=2
        )
        assert cumulative_count == pytest.approx(
            len({a.id for key in keys_to_date for a, _ in monthly_pairs[key]}),
            rel=0.05,
            abs=2,
        )


def test_approx_quantiles_are_within_rank_error(spark, made_up_dir, expected):
    groups = {
        key: np.array([len(ws) for _, ws in members])
        for key, members in expected.by_state_and_class().items()
    }
    actual_rows = estimates.approx_exposure_quantiles(spark, made_up_dir).collect()
    assert_rows_equal(
        [row[:3] for row in actual_rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in actual_rows:
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            values = groups[row[:2]]
            assert (
                value in values
                and (values < value).mean() <= quantile + 0.01
                and (values <= value).mean() >= quantile - 0.01
            )


def test_sampled_rates_are_within_tolerance_and_deterministic(
    spark, stormy_dir, stormy
):
    exposure_by_class = group_by(stormy.exposure, lambda item: item[0].kind)
    actual_rows = estimates.sampled_exposure_rate(spark, stormy_dir).collect()
    assert len(actual_rows) == 2 * len(exposure_by_class)
    for asset_class, phenom, total, sample_size, estimate in actual_rows:
        exact_rate = 100 * np.mean(
            [
                any(w.phenom == phenom for w in ws)
                for _, ws in exposure_by_class[asset_class]
            ]
        )
        assert total == len(exposure_by_class[asset_class])
        assert sample_size == pytest.approx(max(total / 20, min(total, 400)), rel=0.25)
        assert estimate == pytest.approx(
            exact_rate,
            abs=200 / math.sqrt(sample_size) if sample_size < total else 1e-9,
        )
    assert_rows_equal(estimates.sampled_exposure_rate(spark, stormy_dir), actual_rows)


def test_coarse_screen_has_no_false_negatives_and_only_nearby_false_positives(
    spark, stormy_dir, stormy
):
    candidate_pairs = find_candidate_pairs(stormy.assets, stormy.warnings, 0.01)
    nearby_counts = Counter(
        a.id for a, w in candidate_pairs if shapes.distance(a.shape, w.shape) <= 0.01
    )
    actual_counts = {
        row.asset_id: row.possible_warnings
        for row in estimates.coarse_exposure_screen(spark, stormy_dir).collect()
    }
    assert actual_counts.keys() == {a.id for a in stormy.assets if a.shape.vertices}
    assert all(
        len(ws) <= actual_counts.get(a.id, 0) <= nearby_counts[a.id]
        for a, ws in stormy.exposure
    )


def test_county_warned_area_shares_are_within_tolerance(spark, made_up_dir, expected):
    actual_shares = {
        row[:4]: row[4]
        for row in spatial.county_warned_area_share(spark, made_up_dir).collect()
    }
    assert actual_shares == pytest.approx(
        {row[:4]: row[4] for row in expected.county_warned_area_share()}, abs=0.002
    )


def test_exposure_segments_form_compact_clusters(spark, made_up_dir, expected):
    actual_rows = planning.asset_exposure_segments(spark, made_up_dir).collect()
    expected_profiles = [
        (
            a.id,
            len(ws) - tornadoes_in(ws),
            tornadoes_in(ws),
            *(
                greatest(vars(w)[tag] for w in ws) or 0.0
                for tag in ("windtag", "hailtag")
            ),
        )
        for a, ws in expected.exposure
        if ws
    ]
    assert_rows_equal([row[:5] for row in actual_rows], expected_profiles)
    assert len({row[1:] for row in actual_rows}) == len(
        {row[1:5] for row in actual_rows}
    )
    features = np.array([row[1:5] for row in actual_rows])
    segment_ids, labels = np.unique(
        [row.segment for row in actual_rows], return_inverse=True
    )
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    squared_distances = np.array(
        [
            ((standardized - standardized[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(len(segment_ids))
        ]
    )
    assert segment_ids.tolist() == list(range(5))
    assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.95
    assert (
        squared_distances[labels, range(len(actual_rows))].sum()
        <= (standardized**2).sum() / 2
    )


def test_forecast_beats_seasonal_naive_baseline(spark, stormy_dir, stormy):
    states_by_asset = group_by(
        pairs(stormy.assets, stormy.areas()), lambda pair: pair[0].id
    )
    dated_pairs = pairs(
        stormy.assets,
        [w for w in get_latest_versions(stormy.warning_rows(None)) if w.issued],
    )
    observed_counts = Counter(
        (code, a.kind, f"{w.issued:%Y-%m}")
        for a, w in dated_pairs
        for code in {s.region for _, s in states_by_asset[a.id]}
    )
    forecast_rows = planning.seasonal_exposure_forecast(
        spark, stormy_dir, last_year=2025
    ).collect()
    assert Counter(row[:2] for row in forecast_rows) == {
        key[:2]: 12 for key in observed_counts if key[2] < "2026"
    }
    assert all(
        row.last_year_exposures
        == observed_counts[*row[:2], row[2].replace("2026", "2025")]
        for row in forecast_rows
    )
    errors = [
        sum(abs(row[column] - observed_counts[row[:3]]) for row in forecast_rows)
        for column in ("forecast_exposures", "last_year_exposures")
    ]
    assert errors[0] < errors[1]


def test_forecast_level_is_weighted_mean_of_complete_years_despite_variation(spark):
    yearly_totals = {2020: 30, 2021: 900, 2022: 1400, 2023: 800, 2024: 1000, 2025: 1500}
    history_df = spark.createDataFrame(
        [
            ("US-IL", "substation", year, 6, total, 50)
            for year, total in yearly_totals.items()
        ],
        "state_code string, asset_class string, year int, month int, exposures long, warnings long",
    )
    weighted_mean = np.average(
        list(yearly_totals.values())[1:],
        weights=planning.YEARLY_DECAY ** np.arange(4, -1, -1),
    )
    forecast_rows = planning.forecast_next_year(history_df, 2025).collect()
    assert sum(row.forecast_exposures for row in forecast_rows) == pytest.approx(
        weighted_mean
    )


def assert_drawable(geometry_type: str, paths: list[list[int]]) -> None:
    assert paths
    for i, path in enumerate(paths):
        x, y = np.reshape(path, (-1, 2)).T
        assert (
            len(set(zip(x, y)))
            >= {"Point": 1, "LineString": 2, "Polygon": 3}[geometry_type]
        )
        shoelace_sum = x @ np.roll(y, -1) - y @ np.roll(x, -1)
        assert (
            geometry_type != "Polygon"
            or shoelace_sum > 0
            or (i > 0 and shoelace_sum < 0)
        )

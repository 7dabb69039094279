"""Tests for the generic operators with skewed keys, long chains, ties and reduced size thresholds."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id
from galewire.operators.chains import overlap_groups
from galewire.operators.components import connected_components
from galewire.operators.coverage import coverage_fractions
from galewire.operators.failures import ROOT, find_disconnected_nodes
from galewire.operators.nearest import nearest_site_outside_group
from galewire.operators.overlay import area_overlap_fractions
from galewire.operators.paths import shortest_distances
from galewire.operators.ranking import with_group_row_number
from galewire.operators.sizing import measure
from galewire.operators.skew import broadcast_or_salted_join
from galewire.operators.versions import max_row_per_key
from tests.compare import assert_rows_equal
from tests.expected import find_connected_components, group_by, compute_hop_distances
from tests.made_up import random_shape, utc
from tests.shapes import box, intersects, parse, point, ring, wkb


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture
def many_partitions(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    left = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 50 END AS key"
    )
    right = spark.range(80).selectExpr("nullif(id % 40, 3) AS key", "id AS value")
    condition = expr("(id + value) % 7 != 0")
    expected = left.join(
        right.withColumnRenamed("key", "other"), expr("key = other") & condition, how
    ).drop("other")
    assert_rows_equal(
        broadcast_or_salted_join(left, right, "key", how, condition), expected.collect()
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, no_broadcast, many_partitions
):
    left = spark.range(200_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined = broadcast_or_salted_join(left, spark.range(200_000).toDF("key"), "key")
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 200_000 / 5


def test_measure_reports_actual_row_count_and_byte_size(spark):
    measured = measure(
        spark.range(100).selectExpr(
            "repeat('é', 500) AS text", "array_repeat(id, 125) AS numbers"
        )
    )
    assert measured.rows == 100
    assert 200_000 <= measured.bytes < 210_000
    assert measure(spark.range(5).filter("id > 9")).bytes == 0


def test_max_row_per_key_returns_whole_row_and_compares_bytes_unsigned(spark):
    rows = [
        (1, 5, b"\x7f", "b"),
        (1, 5, b"\x80", None),
        (1, None, b"\xff", "c"),
        (2, None, None, "a"),
    ] * 2
    df = spark.createDataFrame(rows, "key int, time int, shape binary, note string")
    assert_rows_equal(
        max_row_per_key(df, ["key"], ["time", "shape"]), [rows[1], rows[3]]
    )


def test_group_row_number_handles_groups_spanning_partitions(
    spark, dice, many_partitions
):
    rows = [
        (dice.choice([None, "big", "big", f"g{dice.randrange(30)}"]), value)
        for value in range(3000)
    ]
    actual = with_group_row_number(
        spark.createDataFrame(rows, "team string, value int"),
        "team",
        [desc("value")],
        "place",
    )
    teams = group_by(reversed(rows), lambda row: row[0]).values()
    assert_rows_equal(
        actual,
        [
            (*row, row_number)
            for team in teams
            for row_number, row in enumerate(team, 1)
        ],
    )


def test_coverage_fractions_for_sparse_multipolygons_and_diagonal_sliver(spark):
    distant_parts = wkb(
        "MultiPolygon", [[ring(0, 0, 0.02, 0.02)], [ring(0, 10, 0.001, 10.001)]]
    )
    sliver = wkb("Polygon", [[(0, 0), (1e-7, 0), (9 + 1e-7, 9), (9, 9), (0, 0)]])
    wide_and_tall_parts = wkb(
        "MultiPolygon", [[ring(0, 0, 1, 0.1)], [ring(2, 0, 2.01, 10)]]
    )
    cases = [
        (distant_parts, box(-1, 0.00493, 1, 0.01022), 0.26384),
        (sliver, box(-1, 1, 4, 20), 1 / 3),
    ]
    cases.append((wide_and_tall_parts, box(0.5, 0.05, 3, 7), (0.025 + 0.0695) / 0.2))
    areas, covers = (
        spark.createDataFrame(
            [(case_id, case[side]) for case_id, case in enumerate(cases)],
            "id int, geometry binary",
        )
        for side in (0, 1)
    )
    actual = coverage_fractions(areas, covers, []).orderBy("id").collect()
    assert [row.share for row in actual] == pytest.approx(
        [fraction for *_, fraction in cases], abs=0.002
    )


def test_area_overlap_fractions_for_touching_degenerate_and_huge_polygons(spark):
    cases = {
        "half": (box(-1, 0, 1, 1), 0.5),
        "beside": (box(-1, 0, 0, 1), 0.0),
        "flat": (
            wkb("Polygon", [[(0.1, 0.1), (0.7, 0.7), (0.3, 0.3), (0.1, 0.1)]]),
            None,
        ),
        "endless": (box(0, -4e9, 1, 4e9), 0.25),
    }
    left = spark.createDataFrame(
        [(name, shape) for name, (shape, _) in cases.items()],
        "name string, geometry binary",
    )
    right = spark.createDataFrame(
        [(1, box(0, 0, 5, 2e9))], "area_id int, geometry binary"
    )
    actual = area_overlap_fractions(
        left.selectExpr("name", "1 AS area_id"), left, right
    )
    assert_rows_equal(
        actual, [(name, 1, fraction) for name, (_, fraction) in cases.items()]
    )


def test_connected_components_of_chain_star_and_random_edges_exceeding_one_task(
    spark, dice, small_tasks
):
    nodes = dice.sample(range(10_000), 900)
    edges = [
        *zip(nodes[:300], nodes[1:301]),
        *((nodes[400], node) for node in nodes[400:600]),
    ]
    edges += [(dice.choice(nodes[600:]), dice.choice(nodes[600:])) for _ in range(150)]
    dice.shuffle(edges)
    expected = [
        (node, min(component))
        for component in find_connected_components((src for src, _ in edges), edges)
        for node in component
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "src long, dst long")),
        expected,
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_overlap_groups_are_exact_regardless_of_sample_size(spark, dice, crowd):
    rows = []
    for node in range(250):
        start = utc(2026, 5, 1) + timedelta(hours=dice.randrange(40))
        shape = random_shape(
            dice,
            dice.choice(["Polygon", "LineString", "Point"]),
            (0, 0),
            spread=4,
            size=2,
        )
        rows.append(
            (node, start, start + timedelta(hours=dice.choice([1, 1, 2])), shape)
        )
    rows.append((250, utc(1990, 1, 1), utc(9000, 1, 1), point(0.25, 0.25)))
    time_overlaps = (
        (a, b) for a, b in combinations(rows, 2) if a[1] < b[2] and b[1] < a[2]
    )
    edges = [
        (a[0], b[0]) for a, b in time_overlaps if intersects(parse(a[3]), parse(b[3]))
    ]
    df = spark.createDataFrame(
        rows, "node int, start timestamp, end timestamp, geometry binary"
    )
    expected = [
        (node, min(component))
        for component in find_connected_components(range(len(rows)), edges)
        for node in component
    ]
    assert_rows_equal(overlap_groups(df, crowd), expected)


def test_shortest_distances_for_paths_that_leave_and_reenter_blocks(
    spark, dice, small_tasks
):
    edges = [(n, n + 1) for n in range(230) if n != 200] + [
        (3, 150),
        (150, 70),
        (140, 20),
        (5, 5),
        (6, 7),
    ]
    edges_df = spark.createDataFrame(dice.sample(edges, len(edges)), "src int, dst int")
    actual = shortest_distances(
        edges_df, spark.createDataFrame([(0,), (0,), (190,), (999,)], "node int"), "src"
    )
    assert_rows_equal(actual, compute_hop_distances(edges, [0, 190]).items())


def test_disconnected_nodes_when_scenarios_need_multiple_split_rounds(spark, dice):
    nodes = [ROOT, *(f"node {i}" for i in range(120))]
    node_pairs = [
        (dice.choice(nodes[max(i - 4, 0) : i]), node)
        for i, node in enumerate(nodes)
        if i
    ]
    node_pairs += [tuple(dice.sample(nodes, 2)) for _ in range(25)]
    edges = [(f"edge {i % 130}", *pair) for i, pair in enumerate(node_pairs)]
    failed_edges = {
        f"storm {i}": {f"edge {dice.randrange(135)}" for _ in range(i % 9 + 1)}
        for i in range(90)
    }
    actual = find_disconnected_nodes(
        spark.createDataFrame(edges, "edge string, src string, dst string"),
        spark.createDataFrame(
            [
                (scenario, edge)
                for scenario in failed_edges
                for edge in failed_edges[scenario]
            ],
            "scenario string, edge string",
        ),
    )
    reachable = {
        scenario: compute_hop_distances(
            (edge[1:] for edge in edges if edge[0] not in failed_edges[scenario]),
            [ROOT],
        )
        for scenario in failed_edges
    }
    assert_rows_equal(
        actual,
        [
            (scenario, node)
            for scenario in failed_edges
            for node in nodes
            if node not in reachable[scenario]
        ],
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_nearest_site_outside_dense_colocated_and_all_site_groups(
    spark, request, dice, shuffled
):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    locations = [
        (dice.randint(-15, 15) / 8, dice.randint(-15, 15) / 8) for _ in range(500)
    ]
    sites = dict(
        enumerate([*locations, *[(0.5, 0.5)] * 30, (170.0, -80.0), (-900.0, 400.0)])
    )
    groups = {
        "core": [
            site for site, location in sites.items() if math.hypot(*location) < 1.4
        ],
        "half the stack": list(range(500, 515)),
        "city": list(range(530)),
        "everything": list(sites),
    }
    actual = nearest_site_outside_group(
        spark.createDataFrame(
            [(name, site) for name in groups for site in groups[name]],
            "group string, site int",
        ),
        spark.createDataFrame(
            [(site, *location) for site, location in sites.items()],
            "site int, x double, y double",
        ),
    )

    def find_nearest(site: int, candidates: set[int]) -> tuple:
        squared_distances = (
            (
                sum((a - b) ** 2 for a, b in zip(sites[site], sites[neighbour])),
                neighbour,
            )
            for neighbour in candidates
        )
        squared_distance, neighbour = min(squared_distances, default=(None, None))
        return neighbour, squared_distance and math.sqrt(squared_distance)

    assert_rows_equal(
        actual,
        [
            (name, site, *find_nearest(site, sites.keys() - members))
            for name, members in groups.items()
            for site in members
        ],
    )

"""Check the spatial join against a brute-force join across grid resolutions and physical plans."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from galewire.functions.geometry import register_sql_functions
from galewire.functions.pieces import SINGLE_CELL_GRID, Grid
from galewire.operators import contacts
from galewire.operators.contacts import self_intersection_pairs
from galewire.operators.sizing import checkpoint
from galewire.operators.spatial_join import (
    _SpatialJoin,
    index_shapes,
    intersecting_pairs,
    spatial_join,
    aggregate_matches,
    spatial_semi_join,
)
from galewire.plans import scope
from galewire.plans.exposure_job import PAIR_COLUMNS
from galewire.plans.state_analysis import StateAnalysis
from tests.compare import assert_rows_equal, get_executed_plan
from tests.made_up import EMPTY_OR_INVALID_GEOMETRIES, random_shape
from tests.shapes import GEOMETRY_TYPES, box, intersects, line, parse, point, wkb

# The JVM interprets larger methods instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def generate_shapes_around(
    seed: int, centre: tuple[float, float], count: int = 90
) -> list[tuple[int, bytes]]:
    rng = random.Random(seed)
    rows = list(
        enumerate(
            [
                *(
                    random_shape(rng, rng.choice(GEOMETRY_TYPES), centre)
                    for _ in range(count)
                ),
                *EMPTY_OR_INVALID_GEOMETRIES,
            ]
        )
    )
    return rows + rows[:8]


def table(spark, rows: list[tuple], key: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{key} int, geometry binary")


def brute_force_join(left: list[tuple], right: list[tuple]) -> list[tuple]:
    return [
        (i, j)
        for (i, a), (j, b) in product(left, right)
        if intersects(parse(a), parse(b))
    ]


LEFT = generate_shapes_around(1, (0, 0))
RIGHT = generate_shapes_around(2, (0, 0))


@pytest.mark.parametrize(
    "grid", [SINGLE_CELL_GRID, Grid(0), Grid(2), Grid(4), Grid(6)], ids=str
)
def test_returns_each_pair_once_for_any_grid(spark, grid):
    assert_rows_equal(
        spatial_join(table(spark, LEFT, "i"), table(spark, RIGHT, "j"), grid=grid),
        brute_force_join(LEFT, RIGHT),
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_keyed_semi_and_outer_joins_match_brute_force(spark, request, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    left = table(spark, LEFT, "i")
    index = index_shapes(table(spark, RIGHT, "j"))
    expected = brute_force_join(list(dict(LEFT).items()), RIGHT)
    match_counts = Counter(i for i, _ in expected)
    assert_rows_equal(intersecting_pairs(left, index, "i"), expected)
    assert_rows_equal(
        intersecting_pairs(left, index, many_points=False),
        brute_force_join(LEFT, RIGHT),
    )
    assert_rows_equal(
        spatial_semi_join(left, index), [row for row in LEFT if match_counts[row[0]]]
    )
    assert_rows_equal(
        aggregate_matches(left, index, "i", F.count("j")),
        [(i, match_counts[i]) for i in dict(LEFT)],
    )


def test_matches_jts_for_arbitrary_coordinates(spark):
    rng = random.Random(3)

    def apply_affine_transform(coordinates: list, shift: float) -> list:
        if isinstance(coordinates[0], float):
            x, y = coordinates
            return [
                -87.3 + 0.83 * x - 0.31 * y + shift,
                41.1 + 0.29 * x + 0.91 * y + shift**2,
            ]
        return [apply_affine_transform(part, shift) for part in coordinates]

    shapes = (
        parse(random_shape(rng, geometry_type, (0, 0), spread=2))
        for geometry_type in ("Point", "Point", *GEOMETRY_TYPES) * 8
    )
    rows = list(
        enumerate(
            wkb(shape.kind, apply_affine_transform(shape.coordinates, rng.random() / 4))
            for shape in shapes
        )
    )
    reader = spark._jvm.org.locationtech.jts.io.WKBReader()
    jts_rows = [(row_id, reader.read(geometry)) for row_id, geometry in rows]
    expected = [
        (i, j) for (i, a), (j, b) in product(jts_rows, jts_rows) if a.intersects(b)
    ]
    assert_rows_equal(
        spatial_join(table(spark, rows, "i"), table(spark, rows, "j")), expected
    )
    assert brute_force_join(rows, rows) == expected


def test_longitudes_do_not_wrap_and_out_of_range_coordinates_match(spark):
    left = list(
        enumerate(
            [
                point(180, 0),
                point(-180, 0),
                point(5000, -7000),
                line((-1e6, 0.5), (1e6, 0.5)),
            ]
        )
    )
    right = list(
        enumerate(
            [
                box(179, -1, 180, 1),
                box(4000, -9000, 6000, -300),
                box(7000, -9000, 8000, -300),
            ]
        )
    )
    assert_rows_equal(
        spatial_join(table(spark, left, "i"), table(spark, right, "j"), grid=Grid(2)),
        [(0, 0), (2, 1), (3, 0)],
    )


def test_preserves_column_names_and_values(spark):
    left = spark.createDataFrame(
        [({"k": 1}, None, box(0, 0, 1, 1))],
        "`a.b` map<string,int>, id int, shape binary",
    )
    right = spark.createDataFrame(
        [("text", [2], point(1, 1))],
        "geometry string, id array<int>, `the place` binary",
    )
    joined = spatial_join(left, right, "shape", "the place")
    assert joined.columns == ["a.b", "id", "geometry", "id"]
    assert [tuple(row) for row in joined.collect()] == [({"k": 1}, None, "text", [2])]


def test_self_join_handles_dense_cells_that_require_splitting(spark):
    rng, step = random.Random(4), 2.0**-14

    def random_vertex() -> tuple:
        return rng.randrange(-4, 40) * step, rng.randrange(-4, 40) * step

    def random_segment(x: float, y: float) -> bytes:
        return line((x, y), (x + rng.randint(-2, 2) * step, y + 2 * step))

    rows = list(
        enumerate(
            [
                *(
                    rng.choice([point, random_segment])(*random_vertex())
                    for _ in range(420)
                ),
                box(0, 0, 9 * step, 1),
            ]
        )
    )
    expected = [
        (i, j)
        for (i, a), (j, b) in combinations(rows, 2)
        if intersects(parse(a), parse(b))
    ]
    assert_rows_equal(
        self_intersection_pairs(table(spark, rows + rows[:5], "id"), "id"), expected
    )


def test_coincident_points_are_bucketed_separately_from_nearby_points(
    spark, monkeypatch
):
    monkeypatch.setattr("galewire.operators.contacts._CROWD", 20)
    rows = list(
        enumerate(
            [point(1, 1)] * 30
            + [point(1 + step * 2.0**-40, 1) for step in range(1, 300)]
        )
    )
    pieces = contacts._bucket_pieces(
        table(spark, rows, "id"), contacts.CONTACT_GRID
    ).frame
    assert (
        max(row["count"] for row in pieces.groupBy("_bucket").count().collect()) == 30
    )
    assert_rows_equal(
        self_intersection_pairs(table(spark, rows, "id"), "id"),
        combinations(range(30), 2),
    )


def test_sql_equi_join_on_cells_matches_brute_force(spark):
    register_sql_functions(spark)
    joined = spark.sql(
        """WITH a AS (SELECT i, explode_outer(ST_Pieces(geometry)) AS piece FROM {left}),
                b AS (SELECT j, explode_outer(ST_Pieces(geometry)) AS piece FROM {right})
        SELECT DISTINCT i, j FROM a JOIN b ON a.piece.cell = b.piece.cell AND ST_PiecesMeet(a.piece, b.piece)""",
        left=table(spark, LEFT, "i"),
        right=table(spark, RIGHT, "j"),
    )
    assert_rows_equal(joined, set(brute_force_join(LEFT, RIGHT)))
    assert not re.search("NestedLoop|Cartesian", get_executed_plan(joined))


@pytest.mark.parametrize("large", [False, True])
def test_deduplicates_by_key_for_small_and_large_inputs(spark, request, large):
    if large:
        request.getfixturevalue("large_inputs")
    left = table(
        spark, [(1, point(0, 0)), (1, point(1, 1)), (1, line((0, 0), (1, 0)))], "i"
    )
    assert_rows_equal(
        intersecting_pairs(
            left, index_shapes(table(spark, [(2, box(0, 0, 1, 1))], "j")), "i"
        ),
        [(1, 2)],
    )


def test_rows_differing_only_in_null_positions_remain_distinct(spark):
    rows = [
        ("x", None, ["x", None]),
        (None, "x", ["x", None]),
        ("x", None, [None, "x"]),
        ("x", None, [None, "x"]),
    ]
    left = spark.createDataFrame(
        rows, "a string, b string, c array<string>"
    ).withColumn("geometry", lit(point(0, 0)))
    assert_rows_equal(
        spatial_join(left.coalesce(1), table(spark, [(2, point(0, 0))], "j")),
        [(*row, 2) for row in rows],
    )


@pytest.mark.parametrize("large", [False, True])
def test_small_index_is_broadcast_and_pairs_are_not_shuffled(sources, request, large):
    if large:
        request.getfixturevalue("large_inputs")
    plan = get_executed_plan(
        scope.count_exposures_per_asset(scope.assets(sources), scope.warnings(sources))
    )
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search("NestedLoop|Cartesian|BatchEvalPython", plan)
    assert plan.count("ArrowEvalPython") == 1, "each geometry is decoded once"
    assert (
        plan.count("- Exchange hashpartitioning") == 1
    ), "only the assets move, to drop their copies"
    assert plan.count("FileScan") == plan.count("EqualTo(subtype,power)") == 1
    assert (
        "ReadSchema: struct<id:string,subtype:string,class:string,geometry:binary>"
        in plan
    )


def test_unique_points_are_not_shuffled_and_geometry_is_not_a_grouping_key(sources):
    assets = scope.assets(sources).select(
        "asset_id", "asset_name", "asset_geometry", "geometry"
    )
    index = index_shapes(scope.warnings(sources).select("warning_id", "geometry"))
    unique_assets = checkpoint(assets.dropDuplicates(["asset_id"]))
    for pairs in (
        intersecting_pairs(assets, index),
        intersecting_pairs(unique_assets, index, "asset_id", unique=True),
    ):
        plan = get_executed_plan(pairs)
        assert (
            plan.count("- Exchange hashpartitioning") == 1
            and plan.count("FileScan") <= 1
        )
        assert not re.search(r"Aggregate\(keys?=\[[^]]*geometry", plan)
    assert plan.index("locate(") < plan.index(
        "Exchange hashpartitioning"
    ), "only the shapes' branch shuffles"


def test_rows_between_indexed_shapes_are_pruned_before_shuffle(spark):
    locations = [(step / 2 + 0.01, step / 2 + 0.01) for step in range(41)]
    left = list(
        enumerate(
            [
                *(point(*location) for location in locations),
                *(line((x, y), (x + 0.01, y)) for x, y in locations),
            ]
        )
    )
    right = [(0, box(0, 0, 0.1, 0.1)), (1, box(20, 20, 20.1, 20.1))]
    join = _SpatialJoin(
        table(spark, left, "i"),
        index_shapes(table(spark, right, "j")),
        "inner",
        "i",
        many_points=True,
    )
    assert_rows_equal(
        join._distinct_sides()[0].select("i"), [(0,), (40,), (41,), (81,)]
    )
    assert_rows_equal(join.result(), brute_force_join(left, right))
    assert_rows_equal(
        intersecting_pairs(
            table(spark, left, "i"), index_shapes(table(spark, [], "j"))
        ),
        [],
    )


def test_large_index_is_joined_on_salted_cells(spark, no_broadcast):
    skewed_rows = [
        (row_id, [point(0.1, 0.1), box(0.05, 0.05, 0.1, 0.1)][row_id % 2])
        for row_id in range(100, 2100)
    ]
    left = table(spark, LEFT + skewed_rows, "i")
    index = index_shapes(table(spark, RIGHT, "j"))
    plan = get_executed_plan(intersecting_pairs(left, index, "i"))
    assert len(re.findall(r"SortMergeJoin \[_cell#\w+, _salt#", plan)) == 2
    assert not re.search("NestedLoop|Cartesian", plan)


def test_widest_join_codegen_stays_below_jit_method_limit(sources):
    code = get_executed_plan(
        scope.build_national_pairs(sources, *PAIR_COLUMNS), "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_JIT_METHOD_BYTES
    )


def test_state_analysis_materializes_asset_names_only_when_requested(sources):
    analysis = StateAnalysis(sources)
    id_pairs = analysis.pairs("asset_id", "warning_id")
    assert "asset_name" not in get_executed_plan(id_pairs)
    assert_rows_equal(
        analysis.pairs("asset_id", "warning_id", "asset_name").drop("asset_name"),
        id_pairs.collect(),
    )

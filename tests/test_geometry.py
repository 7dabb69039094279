"""Tests for WKB decoding and encoding and the spatial SQL functions."""

from __future__ import annotations

import json
import math
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from galewire.functions.geometry import decode, encode, register_sql_functions
from galewire.functions.wkb import decode_wkb
from galewire.operators.spatial_join import spatial_join
from tests.shapes import GEOMETRY_TYPES, box, line, parse, point, ring, wkb

_vertices = some.tuples(*[some.floats(allow_nan=False, allow_infinity=False)] * 2)
_paths = some.lists(_vertices, min_size=1, max_size=4)
_members = {
    "Point": _vertices,
    "LineString": _paths,
    "Polygon": some.lists(_paths, min_size=1, max_size=3),
}
_coordinates = _members | {
    f"Multi{kind}": some.lists(member, max_size=3) for kind, member in _members.items()
}
geometries = some.one_of(
    some.builds(wkb, some.just(kind), _coordinates[kind], some.sampled_from("<>"))
    for kind in GEOMETRY_TYPES
)

POLYGON_WITH_HOLE = wkb("Polygon", [ring(0, 0, 10, 10), ring(4, 4, 6, 6)])
INTERSECTION_CASES = {
    "interior": (point(2, 2), True),
    "on an edge": (point(10, 5), True),
    "on a vertex": (point(0, 0), True),
    "in the hole": (point(5, 5), False),
    "on the hole's edge": (point(4, 5), True),
    "level with the hole's edge": (point(2, 4), True),
    "level with the top edge": (point(-1, 10), False),
    "a hair outside": (point(math.nextafter(10, 11), 5), False),
    "crossing with no vertex inside": (line((-1, 2), (11, 2)), True),
    "grazing a corner": (line((9, 11), (11, 9)), True),
    "only the boxes overlap": (line((9, 12), (12, 9)), False),
    "collinear and overlapping": (line((-2, 0), (3, 0)), True),
    "collinear and apart": (line((11, 0), (12, 0)), False),
    "line in the hole": (line((4.5, 5), (5.5, 5)), False),
    "closed line around it": (line(*ring(-1, -1, 11, 11)), False),
    "contained": (box(1, 1, 2, 2), True),
    "containing": (box(-1, -1, 11, 11), True),
    "shared edge": (box(10, 0, 12, 10), True),
    "polygon in the hole": (box(4.5, 4.5, 5.5, 5.5), False),
    "second point only": (wkb("MultiPoint", [(20, 20), (1, 1)]), True),
    "second polygon only": (
        wkb("MultiPolygon", [[ring(20, 20, 21, 21)], [ring(1, 1, 2, 2)]], ">"),
        True,
    ),
    "in two overlapping members": (
        wkb("MultiPolygon", [[ring(-1, -1, 11, 11)], [ring(-2, -2, 12, 12)[::-1]]]),
        True,
    ),
    "in an unclosed ring": (wkb("Polygon", [ring(-1, -1, 11, 11)[1:]]), True),
    "empty": (wkb("Point", ()), False),
    "cut off": (point(2, 2)[:-1], False),
    "null": (None, None),
}


@settings(deadline=None, database=None)
@given(some.lists(some.none() | geometries, max_size=6))
def test_batch_decoding_matches_reference_parser(values):
    decoded = decode_wkb(pa.array([b"before the slice", *values], pa.binary())[1:])
    assert [(None, *GEOMETRY_TYPES)[code] for code in decoded.code] == [
        parse(value).kind for value in values
    ]
    assert decoded.vertex_counts().tolist() == [
        len(parse(value).vertices) for value in values
    ]
    assert list(map(list, zip(decoded.x, decoded.y))) == [
        vertex for value in values for vertex in parse(value).vertices
    ]


@settings(deadline=None, database=None)
@given(geometries)
def test_rejects_truncated_wkb_and_trailing_bytes(value):
    # Deliberately corrupted copies.
    corrupted = [value[:length] for length in range(len(value))] + [value + b"\0"]
    assert not decode_wkb(pa.array(corrupted, pa.binary())).code.any()


@pytest.mark.parametrize(
    "value",
    # Deliberately corrupted or unsupported values.
    [
        b"\x02" + point(1, 2)[1:],
        struct.pack("<BII", 1, 7, 1) + point(1, 2),
        struct.pack("<BI3d", 1, 1001, 1, 2, 3),
        struct.pack("<BII", 1, 5, 1) + point(1, 2),
        struct.pack("<BII", 1, 6, 2**32 - 1),
        point(math.nan, 1),
        line((0, 0), (math.inf, 1)),
    ],
)
def test_rejects_invalid_or_unsupported_wkb_without_affecting_adjacent_rows(value):
    decoded = decode_wkb(pa.array([point(3, 4), value, point(5, 6)]))
    assert (decoded.code.tolist(), decoded.x.tolist()) == ([1, 0, 1], [3, 5])


@pytest.fixture(scope="module")
def cases(spark):
    rows = [
        (name, shape, POLYGON_WITH_HOLE)
        for name, (shape, _) in INTERSECTION_CASES.items()
    ]
    return spark.createDataFrame(rows, "name string, shape binary, frame binary")


def test_sql_functions(spark, cases):
    register_sql_functions(spark)
    select_exprs = "ST_Intersects(shape, frame), ST_Intersects(frame, shape), ST_GeometryType(shape), ST_AsGeoJSON(shape)"
    result_df = spark.sql(f"SELECT name, {select_exprs} FROM {{cases}}", cases=cases)
    for (
        name,
        intersects,
        intersects_swapped,
        geometry_type,
        geojson,
    ) in result_df.collect():
        value, should_intersect = INTERSECTION_CASES[name]
        shape = parse(value)
        assert intersects is intersects_swapped is should_intersect, name
        assert geometry_type == (shape.kind and f"ST_{shape.kind}")
        assert (geojson and json.loads(geojson)) == (
            shape.kind and {"type": shape.kind, "coordinates": shape.coordinates}
        )


def test_spatial_join_is_symmetric(cases):
    shapes_df = cases.select("name", "shape")
    polygon_df = cases.select("frame").limit(1)
    expected_names = sorted(
        name
        for name, (_, should_intersect) in INTERSECTION_CASES.items()
        if should_intersect
    )
    assert (
        sorted(
            row.name
            for row in spatial_join(shapes_df, polygon_df, "shape", "frame").collect()
        )
        == expected_names
    )
    assert (
        sorted(
            row.name
            for row in spatial_join(polygon_df, shapes_df, "frame", "shape").collect()
        )
        == expected_names
    )


def test_decode_encode_round_trip(cases):
    decoded_df = cases.select("shape", decode("shape").alias("decoded"))
    for original, reencoded in decoded_df.select(
        "shape", encode("decoded.type", "decoded.coordinates")
    ).collect():
        assert (parse(reencoded).kind, parse(reencoded).coordinates) == (
            parse(original).kind,
            parse(original).coordinates,
        )

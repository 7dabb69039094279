"""Brute-force reference geometry for validating the library: pairwise operations with no grid index."""

from __future__ import annotations

import math
import struct
from fractions import Fraction
from functools import cache, cached_property
from itertools import pairwise

import numpy as np

GEOMETRY_TYPES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)


def wkb(kind: str, coordinates, order: str = "<") -> bytes:
    """Encode GeoJSON-style nested coordinates as WKB."""

    def pack_sequence(items, pack_item) -> bytes:
        return struct.pack(order + "I", len(items)) + b"".join(map(pack_item, items))

    def pack_vertex(position) -> bytes:
        return struct.pack(order + "2d", *(position or (math.nan, math.nan)))

    header = struct.pack(order + "BI", order == "<", GEOMETRY_TYPES.index(kind) + 1)
    if kind.startswith("Multi"):
        return header + pack_sequence(
            coordinates, lambda member: wkb(kind.removeprefix("Multi"), member, order)
        )
    if kind == "Polygon":
        return header + pack_sequence(
            coordinates, lambda ring: pack_sequence(ring, pack_vertex)
        )
    return header + (
        pack_vertex(coordinates)
        if kind == "Point"
        else pack_sequence(coordinates, pack_vertex)
    )


def ring(west: float, south: float, east: float, north: float) -> list:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def point(x: float, y: float) -> bytes:
    return wkb("Point", (x, y))


def line(*vertices) -> bytes:
    return wkb("LineString", vertices)


def box(*bounds: float) -> bytes:
    return wkb("Polygon", [ring(*bounds)])


class Shape:
    def __init__(self, kind: str | None, coordinates: list):
        self.kind, self.coordinates = kind, coordinates
        base_type = (kind or "").removeprefix("Multi")
        members = [
            member
            for member in ([coordinates] if base_type == kind else coordinates)
            if member
        ]
        self.members = [
            {"Point": [[member]], "LineString": [member]}.get(base_type, member)
            for member in members
        ]
        self.paths = [path for member in self.members for path in member]
        self.vertices = [vertex for path in self.paths for vertex in path]
        self.polygons = (
            [_edges(member) for member in self.members]
            if base_type == "Polygon"
            else []
        )

    @cached_property
    def edges(self) -> np.ndarray:
        return _edges(self.paths)

    @cached_property
    def bounds(self) -> tuple:
        axes = list(zip(*self.vertices))
        return (*map(min, axes), *map(max, axes)) if axes else (None,) * 4


def _edges(paths: list) -> np.ndarray:
    return np.array(
        [
            (*a, *b)
            for path in paths
            for a, b in pairwise(path * 2 if len(path) == 1 else path)
        ]
    ).reshape(-1, 4)


@cache
def parse(data: bytes | None) -> Shape:
    """Parse WKB into a Shape. Null or unreadable input returns a Shape whose ``kind`` is None."""
    offset = 0

    def unpack(fmt: str) -> list:
        nonlocal offset
        values = struct.unpack_from(fmt, data, offset)
        offset += struct.calcsize(fmt)
        return list(values)

    def read_geometry() -> tuple:
        order = "><"[unpack("B")[0]]
        kind = GEOMETRY_TYPES[unpack(order + "I")[0] - 1]

        def read_sequence(read_item) -> list:
            return [read_item() for _ in range(unpack(order + "I")[0])]

        if kind == "Point":
            vertex = unpack(order + "2d")
            return kind, [] if math.isnan(vertex[0]) else vertex
        if kind == "LineString":
            return kind, read_sequence(lambda: unpack(order + "2d"))
        return kind, read_sequence(
            lambda: (
                read_sequence(lambda: unpack(order + "2d"))
                if kind == "Polygon"
                else read_geometry()[1]
            )
        )

    try:
        return Shape(*read_geometry())
    except (TypeError, IndexError, struct.error):
        return Shape(None, [])


def _orientation(edges: np.ndarray, x, y) -> np.ndarray:
    x1, y1, x2, y2 = np.moveaxis(edges, -1, 0)
    return np.sign((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1))


def contains_point(shape: Shape, x: float, y: float) -> bool:
    """Test a point against each member polygon using the even-odd rule. The result is undefined on the boundary."""
    for edges in shape.polygons:
        straddles_y = (edges[:, 1] > y) != (edges[:, 3] > y)
        if (
            np.sum(
                straddles_y
                & (_orientation(edges, x, y) == np.sign(edges[:, 3] - edges[:, 1]))
            )
            % 2
        ):
            return True
    return False


def _overlaps_bbox(edges: np.ndarray, bbox_min, bbox_max) -> np.ndarray:
    starts, ends = edges[..., :2], edges[..., 2:]
    return (
        (np.minimum(starts, ends) <= bbox_max) & (np.maximum(starts, ends) >= bbox_min)
    ).all(axis=-1)


@cache
def intersects(a: Shape, b: Shape) -> bool:
    if not (a.vertices and b.vertices):
        return False
    if any(
        contains_point(outer, *path[0])
        for inner, outer in ((a, b), (b, a))
        if outer.polygons
        for path in inner.paths
    ):
        return True
    edges_a = a.edges[_overlaps_bbox(a.edges, b.bounds[:2], b.bounds[2:])][:, None]
    edges_b = b.edges[_overlaps_bbox(b.edges, a.bounds[:2], a.bounds[2:])][None]
    bbox_overlaps = _overlaps_bbox(
        edges_a,
        np.minimum(edges_b[..., :2], edges_b[..., 2:]),
        np.maximum(edges_b[..., :2], edges_b[..., 2:]),
    )
    straddles = [
        _orientation(p, q[..., 0], q[..., 1]) * _orientation(p, q[..., 2], q[..., 3])
        <= 0
        for p, q in ((edges_a, edges_b), (edges_b, edges_a))
    ]
    return bool((bbox_overlaps & straddles[0] & straddles[1]).any())


def distance(a: Shape, b: Shape) -> float:
    def min_vertex_edge_distance(source: Shape, target: Shape) -> float:
        start = target.edges[None, :, :2]
        direction = target.edges[None, :, 2:] - target.edges[None, :, :2]
        offset = np.array(source.vertices)[:, None] - start
        projection = np.clip(
            (offset * direction).sum(-1) / np.maximum((direction**2).sum(-1), 1e-300),
            0,
            1,
        )
        return float(
            np.linalg.norm(offset - projection[..., None] * direction, axis=-1).min()
        )

    return (
        0.0
        if intersects(a, b)
        else min(min_vertex_edge_distance(a, b), min_vertex_edge_distance(b, a))
    )


def great_circle_km(x1: float, y1: float, x2: float, y2: float) -> float:
    def to_unit_vector(x: float, y: float) -> tuple:
        x, y = math.radians(x), math.radians(y)
        return math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y)

    return (
        2
        * 6371.0088
        * math.asin(math.dist(to_unit_vector(x1, y1), to_unit_vector(x2, y2)) / 2)
    )


def fraction_inside(segment: np.ndarray, polygon: Shape) -> float:
    """Return the fraction of a segment inside a polygon or on its boundary, using exact intersection points."""
    x1, y1, x2, y2 = map(Fraction, segment)
    dx, dy = x2 - x1, y2 - y1
    splits = {Fraction(0), Fraction(1)}
    collinear_intervals = []
    candidate_edges = polygon.edges[
        _overlaps_bbox(
            polygon.edges,
            np.minimum(segment[:2], segment[2:]),
            np.maximum(segment[:2], segment[2:]),
        )
    ]
    for ax, ay, bx, by in (map(Fraction, edge) for edge in candidate_edges if dx or dy):
        if cross_product := dx * (by - ay) - dy * (bx - ax):
            splits.add(((ax - x1) * (by - ay) - (ay - y1) * (bx - ax)) / cross_product)
        elif (ax - x1) * dy == (ay - y1) * dx:
            collinear_intervals.append(
                sorted(
                    ((x - x1) * dx + (y - y1) * dy) / (dx**2 + dy**2)
                    for x, y in ((ax, ay), (bx, by))
                )
            )
            splits.update(collinear_intervals[-1])
    total = 0.0
    for low, high in pairwise(sorted(split for split in splits if 0 <= split <= 1)):
        midpoint = (low + high) / 2
        if any(a <= midpoint <= b for a, b in collinear_intervals) or contains_point(
            polygon, float(x1 + midpoint * dx), float(y1 + midpoint * dy)
        ):
            total += float(high - low)
    return total


def covered_area(polygon: Shape, covering_shapes: list[Shape]) -> float:
    """Return the polygon's area covered by any shape, summed exactly over slabs between vertices and intersections."""
    if not polygon.polygons:
        return 0.0
    edges = np.concatenate([shape.edges for shape in (polygon, *covering_shapes)])
    edges = edges[_overlaps_bbox(edges, polygon.bounds[:2], polygon.bounds[2:])]
    (x, y), (dx, dy) = edges[:, :2].T, (edges[:, 2:] - edges[:, :2]).T
    with np.errstate(divide="ignore", invalid="ignore"):
        edge_fraction = ((x - x[:, None]) * dy - (y - y[:, None]) * dx) / (
            dx[:, None] * dy - dy[:, None] * dx
        )
        on_edge = (edge_fraction >= 0) & (edge_fraction <= 1)
        intersection_ys = (y[:, None] + edge_fraction * dy[:, None])[
            on_edge & on_edge.T
        ]
    slab_bounds = np.unique(
        np.clip(
            [*edges[:, 1], *edges[:, 3], *intersection_ys],
            polygon.bounds[1],
            polygon.bounds[3],
        )
    )

    def get_scanline_intervals(shapes: list[Shape], scan_y: float) -> list:
        intervals = []
        for member in (
            member
            for shape in shapes
            if shape.bounds[1] < scan_y < shape.bounds[3]
            for member in shape.polygons
        ):
            x1, y1, x2, y2 = member[
                (member[:, 1] > scan_y) != (member[:, 3] > scan_y)
            ].T
            intervals += (
                np.sort(x1 + (x2 - x1) * (scan_y - y1) / (y2 - y1))
                .reshape(-1, 2)
                .tolist()
            )
        return sorted(intervals)

    total = 0.0
    for low, high in pairwise(slab_bounds):
        polygon_intervals, max_end = (
            get_scanline_intervals([polygon], (low + high) / 2),
            -math.inf,
        )
        for start, end in get_scanline_intervals(covering_shapes, (low + high) / 2):
            total += (high - low) * sum(
                max(0.0, min(end, east) - max(start, max_end, west))
                for west, east in polygon_intervals
            )
            max_end = max(max_end, end)
    return float(total)

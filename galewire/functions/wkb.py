"""Vectorized decoding of well-known binary (WKB) from Arrow batches into flat arrays."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Geometry types in the order of their WKB codes, 1 to 6.
TYPE_NAMES = (
    "Point",
    "LineString",
    "Polygon",
    "MultiPoint",
    "MultiLineString",
    "MultiPolygon",
)
POINT, LINE, POLYGON = 1, 2, 3
VERTEX_BYTES = 16
# Estimated vertices that tessellation adds to a geometry per cell, and the vertex budget per chunk.
_VERTICES_PER_CELL = 8
_VERTICES_PER_PORTION = 100_000


class GeometryBatch(NamedTuple):
    """A batch of geometries. A *path* is one point, one line or one ring, in stored order."""

    code: np.ndarray  # per row: the WKB type, 0 if null or invalid
    row: np.ndarray  # per path: its row index
    opens_member: np.ndarray  # per path: false for the interior rings of a polygon
    size: np.ndarray  # per path: its number of vertices, at least 1
    x: np.ndarray  # per vertex
    y: np.ndarray

    def vertex_counts(self) -> np.ndarray:
        return np.bincount(self.row, self.size, len(self.code)).astype(np.int64)

    def bounds(self) -> np.ndarray:
        """Return xmin, ymin, xmax and ymax for each row, or NaN for rows without vertices."""
        counts = self.vertex_counts()
        starts = offsets(counts)[:-1][counts > 0]
        bbox = np.full((4, len(counts)), np.nan)
        bbox[:, counts > 0] = [
            ufunc.reduceat(coords, starts)
            for ufunc in (np.minimum, np.maximum)
            for coords in (self.x, self.y)
        ]
        return bbox

    def keep_paths(self, path_mask: np.ndarray) -> GeometryBatch:
        vertex_mask = np.repeat(path_mask, self.size)
        paths = (
            self.row[path_mask],
            self.opens_member[path_mask],
            self.size[path_mask],
        )
        return GeometryBatch(
            self.code, *paths, self.x[vertex_mask], self.y[vertex_mask]
        )


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return run_indices, np.arange(len(run_indices)) - offsets(counts)[run_indices]


def to_list_array(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """Group consecutive values into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


class _BatchReader:
    """Tracks one cursor per value of a binary array. Reading past a value's end marks it invalid."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary())
        _, value_offsets, data = values.buffers()
        value_offsets = np.frombuffer(value_offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        self.data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)]
        )
        self.position = value_offsets[:-1].copy()
        self.end = value_offsets[1:]
        self.sound = values.is_valid().to_numpy(zero_copy_only=False).copy()
        self.big_endian = np.zeros(len(values), bool)

    def numbers(
        self, dtype: str, positions: np.ndarray, big_endian: np.ndarray
    ) -> np.ndarray:
        values = np.ndarray(len(self.data) - 7, dtype, self.data, strides=(1,))[
            positions
        ]
        values[big_endian] = values[big_endian].byteswap()
        return values

    def skip(self, rows: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
        starts = self.position[rows]
        self.sound[rows] &= starts + num_bytes <= self.end[rows]
        self.position[rows] = np.minimum(starts + num_bytes, self.end[rows])
        return starts

    def integer(self, rows: np.ndarray) -> np.ndarray:
        return self.numbers("<u4", self.skip(rows, 4), self.big_endian[rows]).astype(
            np.int64
        )

    def header(self, rows: np.ndarray) -> np.ndarray:
        byte_order = self.data[self.skip(rows, 1)]
        self.sound[rows] &= byte_order <= 1
        self.big_endian[rows] = byte_order == 0
        return self.integer(rows)


def _find_paths(reader: _BatchReader) -> tuple[np.ndarray, list[np.ndarray]]:
    """Scan all values in lockstep, one path per iteration, recording the byte offsets of the vertices."""
    rows = np.arange(len(reader.sound))
    code = reader.header(rows)
    reader.sound &= (code >= 1) & (code <= len(TYPE_NAMES))
    base_type = (code - 1) % 3 + 1
    is_multi = code > POLYGON
    members_left = np.ones_like(code)
    paths_left = np.zeros_like(code)
    members_left[is_multi] = reader.integer(rows[is_multi])
    path_batches = []
    while len(rows) or not path_batches:
        rows = rows[reader.sound[rows] & (members_left[rows] + paths_left[rows] > 0)]
        starts_member = paths_left[rows] == 0
        member_rows = rows[starts_member]
        multi_rows = member_rows[is_multi[member_rows]]
        polygon_rows = member_rows[base_type[member_rows] == POLYGON]
        member_code = reader.header(multi_rows)
        reader.sound[multi_rows] &= member_code == base_type[multi_rows]
        members_left[member_rows] -= 1
        paths_left[member_rows] = 1
        paths_left[polygon_rows] = reader.integer(polygon_rows)

        has_path = paths_left[rows] > 0
        path_rows = rows[has_path]
        size = np.ones_like(path_rows)
        has_vertex_count = base_type[path_rows] != POINT
        size[has_vertex_count] = reader.integer(path_rows[has_vertex_count])
        start = reader.skip(path_rows, size * VERTEX_BYTES)
        paths_left[path_rows] -= 1
        path_batches.append(
            (
                path_rows,
                starts_member[has_path],
                size,
                start,
                reader.big_endian[path_rows],
            )
        )
    reader.sound &= reader.position == reader.end
    return code, [np.concatenate(field) for field in zip(*path_batches)]


def decode_wkb(values: pa.Array) -> GeometryBatch:
    """Decode 2-D WKB of either byte order.

    Values with an unsupported type, truncated data, trailing bytes or non-finite coordinates are marked invalid.
    A point with two NaN coordinates is the standard encoding of an empty point.
    """
    reader = _BatchReader(values)
    code, (row, starts_member, size, start, big_endian) = _find_paths(reader)
    valid_paths = np.flatnonzero(reader.sound[row] & (size > 0))
    valid_paths = valid_paths[np.argsort(row[valid_paths], kind="stable")]
    row, size = row[valid_paths], size[valid_paths]

    path, vertex_index = expand_runs(size)
    positions = start[valid_paths][path] + vertex_index * VERTEX_BYTES
    needs_byteswap = big_endian[valid_paths][path]
    x = reader.numbers("<f8", positions, needs_byteswap)
    y = reader.numbers("<f8", positions + 8, needs_byteswap)
    first_vertex = offsets(size)[:-1]
    is_empty_point = (
        (code[row] % 3 == POINT) & np.isnan(x[first_vertex]) & np.isnan(y[first_vertex])
    )
    reader.sound[
        row[path[~(np.isfinite(x) & np.isfinite(y) | is_empty_point[path])]]
    ] = False
    geometries = GeometryBatch(
        np.where(reader.sound, code, 0), row, starts_member[valid_paths], size, x, y
    )
    return geometries.keep_paths(reader.sound[row] & ~is_empty_point)


def tessellate_in_chunks(
    values: pa.Array, cell_size: float, tessellate: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Tessellate a batch in chunks, since memory use scales with the grid cells covered rather than the row count."""
    geometries = decode_wkb(values)
    xmin, ymin, xmax, ymax = (
        np.nan_to_num(geometries.bounds()).clip(-360, 360) / cell_size
    )
    estimated_vertices = (xmax - xmin + 1) * (
        geometries.vertex_counts() + _VERTICES_PER_CELL * (ymax - ymin + 1)
    )
    starts = (
        np.flatnonzero(
            np.diff(offsets(estimated_vertices)[:-1] // _VERTICES_PER_PORTION)
        )
        + 1
    )
    return pa.concat_arrays(
        [
            tessellate(values[start:end])
            for start, end in pairwise([0, *starts, len(values)])
        ]
    )

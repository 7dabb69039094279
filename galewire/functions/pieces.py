"""Tessellate geometries on a square grid so Spark can join them on an integer cell key.

A *piece* represents one geometry within one cell:

``touched``, ``filled``
    Bitmasks over the cell's 8x8 subcells (*squares*), marking those the geometry intersects and those
    it fully covers. They resolve most candidate pairs without any edge tests.
``edges``
    The edges that pass through the cell, with their original vertices, oriented northward. A point
    is a zero-length edge. A polygon's interior cells have no edges, however complex its boundary is.
    ``north``, ``south``, ``west`` and ``east`` are the edge's contribution to the winding number of a
    point on that side of it. The winding number is computed along a ray that runs east to the cell
    boundary and then north, so edges outside the cell add a constant, included in the first edge.
    ``seed`` marks one edge per path, in the cell where it starts, and is used to detect containment.
``lone``
    For each subcell that a single edge splits into interior and exterior, that edge's 1-based index:
    positive if the interior is on its left, negative if on its right. It is 0 for all other subcells.
``xmin``, ``ymin``, ``xmax``, ``ymax``
    The geometry's bounding box, clipped to the cell.

Tessellation never creates new vertices, so it adds no rounding error to the predicates.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bitmap_construct_agg, col
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from galewire.functions.wkb import (
    GeometryBatch,
    expand_runs,
    tessellate_in_chunks,
    to_list_array,
    offsets,
    decode_wkb,
    to_struct_array,
)

Box = tuple[float, float, float, float]
BOUNDS = ("xmin", "ymin", "xmax", "ymax")

# Floating-point tolerance for determining which cells an edge passes through.
_EPSILON = 1e-12
# Grid extent from the origin in degrees: the smallest power of two greater than 180.
_HALF_SPAN = 256.0
# Primes just below the 32,768-bit size of a Spark bitmap.
_BLOOM_FILTER_SIZES = (32749, 32713, 32687)


def double_fields(*names: str) -> list[StructField]:
    return [StructField(name, DoubleType()) for name in names]


ENDPOINT_FIELDS = ("x1", "y1", "x2", "y2")
EDGE_SCHEMA = StructType(
    [
        *double_fields(*ENDPOINT_FIELDS),
        *(
            StructField(side, IntegerType())
            for side in ("north", "south", "west", "east")
        ),
        StructField("seed", BooleanType()),
    ]
)
PIECE_SCHEMA = StructType(
    [
        *(StructField(name, LongType()) for name in ("cell", "touched", "filled")),
        StructField("edges", ArrayType(EDGE_SCHEMA)),
        StructField("lone", ArrayType(ByteType())),
        *double_fields(*BOUNDS),
    ]
)
POINT_LOCATION_SCHEMA = StructType(
    [
        PIECE_SCHEMA["cell"],
        PIECE_SCHEMA["touched"],
        StructField("square", IntegerType()),
        *double_fields("x", "y"),
    ]
)


class Grid(NamedTuple):
    """A grid of square cells, each ``2 ** -level`` degrees wide.

    The outermost cells extend to infinity, so out-of-range coordinates can't inflate the cell count.
    """

    level: int

    @classmethod
    def with_squares_under(cls, max_size: float) -> Grid:
        """Return the coarsest grid whose subcells are at most ``max_size`` wide."""
        return cls(math.ceil(-math.log2(max_size * 8)))

    @property
    def size(self) -> float:
        return 2.0**-self.level

    @property
    def width(self) -> int:
        """The number of cells along either axis."""
        return int(2 * _HALF_SPAN / self.size)

    def index(self, coordinate: np.ndarray) -> np.ndarray:
        cell_offset = np.floor(
            np.clip(coordinate, -_HALF_SPAN, _HALF_SPAN) / self.size
        ).astype(np.int64)
        return np.clip(cell_offset + self.width // 2, 0, self.width - 1)

    def limits(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lower = index * self.size - _HALF_SPAN
        return np.where(index > 0, lower, -np.inf), np.where(
            index < self.width - 1, lower + self.size, np.inf
        )

    def cell(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return each point's cell key. Keys are in column-major order, from south to north."""
        return self.index(x) * self.width + self.index(y)

    def corner_sql(self, cell: str) -> tuple[str, str]:
        """Build SQL for the coordinates of a cell's southwest corner."""
        return tuple(
            f"(({cell} {op} {self.width}) * {self.size}D - {_HALF_SPAN}D)"
            for op in ("div", "%")
        )

    def enclosing_sql(self, cell: str, parent_grid: Grid) -> str:
        """Build SQL for the key of a cell's parent in a coarser grid."""
        ratio = self.width // parent_grid.width
        return f"({cell} div {self.width * ratio}) * {parent_grid.width} + ({cell} % {self.width}) div {ratio}"

    def squares(self) -> Grid:
        """Return the finer grid formed by splitting each cell into 8x8 subcells."""
        return Grid(self.level + 3)

    def square(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return each point's subcell index within its cell, which is also its position in the bitmasks."""
        subgrid = self.squares()
        return subgrid.index(x) % 8 * 8 + subgrid.index(y) % 8


# With only one cell, a single piece holds the entire geometry.
SINGLE_CELL_GRID = Grid(level=-9)
# Cells about half as wide as a typical geometry keep both index size and edge-test cost low.
STORM_GRID = Grid(level=3)


class CellBloomFilter(NamedTuple):
    """A fixed-size (12 KB) Bloom filter of cell keys. No false negatives; false positives increase with key count."""

    bitmaps: list[bytes]

    @staticmethod
    def aggregates(cell_col: str) -> dict[str, Column]:
        """Return the Spark aggregate expressions that build the bitmaps, keyed by name."""
        return {
            f"sieve_{size}": bitmap_construct_agg(col(cell_col) % size)
            for size in _BLOOM_FILTER_SIZES
        }

    def passes(self, cells: np.ndarray) -> np.ndarray:
        bit_arrays = (
            np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
            for bitmap in self.bitmaps
        )
        return np.logical_and.reduce(
            [bits[cells % size] for bits, size in zip(bit_arrays, _BLOOM_FILTER_SIZES)]
        )


class Edges(NamedTuple):
    """Columnar edge data. ``turn`` is 1 if the polygon interior is west of the edge, -1 if east, otherwise 0."""

    row: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray
    turn: np.ndarray
    opens_path: np.ndarray


def extract_edges(batch: GeometryBatch) -> Edges:
    """Extract edges oriented northward, signed as if shells were counter-clockwise and holes clockwise."""
    x, y = batch.x, batch.y
    path_idx, offset = expand_runs(batch.size)
    start = np.arange(len(path_idx))
    first = start - offset
    is_last = offset == batch.size[path_idx] - 1
    end = np.where(is_last, first, start + 1)
    cross_product = (x - x[first]) * (y[end] - y[first]) - (x[end] - x[first]) * (
        y - y[first]
    )
    is_ccw = np.bincount(path_idx, cross_product, len(batch.size)) >= 0
    is_ring = batch.code[batch.row] % 3 == 0
    winding_sign = (np.where(is_ccw == batch.opens_member, 1, -1) * is_ring)[path_idx]

    closes_open_ring = is_ring[path_idx] & ((x != x[end]) | (y != y[end]))
    is_edge = ~is_last | (offset == 0) | closes_open_ring
    start = start[is_edge]
    end = end[is_edge]
    winding_sign = winding_sign[is_edge]
    is_southward = y[start] > y[end]
    low = np.where(is_southward, end, start)
    high = np.where(is_southward, start, end)
    winding_sign = np.where(is_southward, -winding_sign, winding_sign).astype(np.int32)
    return Edges(
        batch.row[path_idx[is_edge]],
        x[low],
        y[low],
        x[high],
        y[high],
        winding_sign,
        offset[is_edge] == 0,
    )


class _BoundaryCells(NamedTuple):
    """The cells that edges pass through. A *slot* is an integer key for a (geometry, cell) pair."""

    slot: np.ndarray  # sorted ascending
    winding: np.ndarray  # per slot
    inner: (
        np.ndarray
    )  # per slot: number of consecutive interior cells directly to the north
    edge_counts: np.ndarray  # per slot
    edge: np.ndarray  # edge indices, flattened in slot order


def _rasterize_edges(edges: Edges, grid: Grid, reach: float) -> _BoundaryCells:
    """Find the cells within distance ``reach`` of each edge.

    An edge that crosses a column's eastern boundary changes the winding number from its lowest cell in
    that column northward. The deltas cancel within each column, so one cumulative sum covers all columns.
    """
    min_column = grid.index(np.minimum(edges.x1, edges.x2) - reach)
    edge_idx, offset = expand_runs(
        grid.index(np.maximum(edges.x1, edges.x2) + reach) - min_column + 1
    )
    column = min_column[edge_idx] + offset
    row, x1, y1, x2, y2, winding_sign, _ = (field[edge_idx] for field in edges)
    west, east = grid.limits(column)
    is_vertical = x1 == x2
    dx = np.where(is_vertical, 1.0, x2 - x1)
    t_west = np.where(is_vertical, 0.0, np.clip((west - reach - x1) / dx, 0, 1))
    t_east = np.where(is_vertical, 1.0, np.clip((east + reach - x1) / dx, 0, 1))
    y_values = [y1 * (1 - t) + y2 * t for t in (t_west, t_east)]
    min_y_idx = grid.index(np.minimum(*y_values) - _EPSILON - reach)
    max_y_idx = grid.index(np.maximum(*y_values) + _EPSILON + reach)
    winding_delta = winding_sign * ((x2 >= east).astype(np.int32) - (x1 >= east))

    run_idx, offset = expand_runs(max_y_idx - min_y_idx + 1)
    slot = ((row * grid.width + column) * grid.width + min_y_idx)[run_idx] + offset
    order = np.argsort(slot, kind="stable")
    slot = slot[order]
    run_idx = run_idx[order]
    offset = offset[order]
    last_idx = np.flatnonzero(np.diff(slot, append=-1))
    winding = np.cumsum(winding_delta[run_idx] * (offset == 0))[last_idx]
    interior_counts = np.where(winding != 0, np.diff(slot[last_idx], append=0) - 1, 0)
    return _BoundaryCells(
        slot[last_idx],
        winding,
        interior_counts,
        np.diff(last_idx, prepend=-1),
        edge_idx[run_idx],
    )


def _pack_bitmasks(
    slots: np.ndarray, grid: Grid, run_starts: np.ndarray, run_lengths: np.ndarray
) -> np.ndarray:
    """Pack northward runs of subcells, given as slots in the finer grid, into one bitmask per slot."""
    column_key, south = np.divmod(run_starts[run_lengths > 0], grid.width * 8)
    north = south + run_lengths[run_lengths > 0]
    run_idx, offset = expand_runs((north - 1) // 8 - south // 8 + 1)
    cell_row = south[run_idx] // 8 + offset
    low, high = (
        np.clip(bound[run_idx] - cell_row * 8, 0, 8) for bound in (south, north)
    )
    masks = np.zeros(len(slots), np.int64)
    slot_idx = np.searchsorted(slots, column_key[run_idx] // 8 * grid.width + cell_row)
    np.add.at(
        masks, slot_idx, ((1 << high) - (1 << low)) << column_key[run_idx] % 8 * 8
    )
    return masks


def _edge_records(
    edges: Edges, boundary: _BoundaryCells, grid: Grid
) -> dict[str, np.ndarray]:
    """Compute the ``EDGE_SCHEMA`` fields for each edge relative to its boundary cell."""
    _, x1, y1, x2, y2, winding_sign, is_path_start = (
        field[boundary.edge] for field in edges
    )
    slot_idx, offset = expand_runs(boundary.edge_counts)
    cell = (boundary.slot % grid.width**2)[slot_idx]
    _, cell_xmax = grid.limits(cell // grid.width)
    north = (boundary.winding[slot_idx] * (offset == 0)).astype(np.int32)
    east = north - winding_sign * (x2 >= cell_xmax)
    winding_terms = (
        north,
        east + winding_sign * (x1 >= cell_xmax),
        east + winding_sign,
        east,
    )
    return dict(
        zip(
            EDGE_SCHEMA.names,
            (
                x1,
                y1,
                x2,
                y2,
                *winding_terms,
                is_path_start & (grid.cell(x1, y1) == cell),
            ),
        )
    )


def _single_edge_lookup(
    edges: Edges, boundary: _BoundaryCells, subcells: _BoundaryCells, grid: Grid
) -> np.ndarray:
    """Build the 64-entry ``lone`` lookup table for each boundary cell."""
    has_one_edge = subcells.edge_counts == 1
    edge_idx = subcells.edge[offsets(subcells.edge_counts)[:-1][has_one_edge]]
    column_key, subcell_row = np.divmod(subcells.slot[has_one_edge], grid.width * 8)
    _, subcell_xmax = grid.squares().limits(column_key % (grid.width * 8))
    east_winding = subcells.winding[has_one_edge] - edges.turn[edge_idx] * (
        edges.x2[edge_idx] >= subcell_xmax
    )
    sign = (east_winding + edges.turn[edge_idx] != 0).astype(int) - (east_winding != 0)

    slot_idx = np.searchsorted(
        boundary.slot, column_key // 8 * grid.width + subcell_row // 8
    )
    edge_keys = expand_runs(boundary.edge_counts)[0] * len(edges.row) + boundary.edge
    ordinal = (
        np.searchsorted(edge_keys, slot_idx * len(edges.row) + edge_idx)
        - offsets(boundary.edge_counts)[slot_idx]
        + 1
    )
    edge_lookup = np.zeros((len(boundary.slot), 8, 8), np.int8)
    edge_lookup[slot_idx, column_key % 8, subcell_row % 8] = np.where(
        ordinal <= np.iinfo(np.int8).max, sign * ordinal, 0
    )
    return edge_lookup.ravel()


def _tessellate(
    values: pa.Array,
    grid: Grid,
    reach: float,
    window: Box | None,
    for_points: bool,
    sieve: CellBloomFilter | None,
) -> pa.Array:
    batch = decode_wkb(values)
    xmin, ymin, xmax, ymax = batch.bounds() + np.array(
        [[-reach], [-reach], [reach], [reach]]
    )
    if window:
        in_window = (
            (xmax >= window[0])
            & (ymax >= window[1])
            & (xmin <= window[2])
            & (ymin <= window[3])
        )
        batch = batch.keep_paths(in_window[batch.row])
    edges = extract_edges(batch)
    # The extra tolerance ensures that the parent cell of every rasterized subcell is included.
    boundary = _rasterize_edges(edges, grid, reach + _EPSILON)
    subcells = _rasterize_edges(edges, grid.squares(), reach)
    boundary_idx, offset = expand_runs(boundary.inner + 1)
    slot = boundary.slot[boundary_idx] + offset
    is_boundary = offset == 0
    filled = _pack_bitmasks(slot, grid, subcells.slot + 1, subcells.inner)
    edge_lookup = (
        _single_edge_lookup(edges, boundary, subcells, grid)
        if for_points
        else np.zeros(0, np.int8)
    )

    row, cell = np.divmod(slot, grid.width**2)
    (west, east), (south, north) = map(grid.limits, np.divmod(cell, grid.width))
    pieces = to_struct_array(
        cell=cell,
        touched=filled
        | _pack_bitmasks(slot, grid, subcells.slot, np.ones_like(subcells.slot)),
        filled=filled,
        edges=to_list_array(
            boundary.edge_counts[boundary_idx] * is_boundary,
            to_struct_array(**_edge_records(edges, boundary, grid)),
        ),
        lone=to_list_array(64 * for_points * is_boundary, pa.array(edge_lookup)),
        xmin=np.maximum(xmin[row], west),
        ymin=np.maximum(ymin[row], south),
        xmax=np.minimum(xmax[row], east),
        ymax=np.minimum(ymax[row], north),
    )
    if sieve:
        passes_filter = sieve.passes(cell)
        row = row[passes_filter]
        pieces = pieces.filter(passes_filter)
    return to_list_array(np.bincount(row, minlength=len(values)), pieces)


def make_tessellate_udf(
    grid: Grid,
    reach: float = 0.0,
    window: Box | None = None,
    for_points: bool = False,
    sieve: CellBloomFilter | None = None,
):
    """Create a UDF that tessellates WKB into an array of pieces (empty for null, empty or malformed input).

    ``reach`` extends the pieces to cover everything within that distance of the geometry. Geometries
    entirely outside ``window`` are skipped, as are cells rejected by the Bloom filter ``sieve``.
    ``lone`` is populated only when ``for_points`` is true.
    """
    margin = reach + _EPSILON if reach else 0.0

    def tessellate(values):
        return tessellate_in_chunks(
            values,
            grid.size,
            lambda chunk: _tessellate(chunk, grid, margin, window, for_points, sieve),
        )

    return arrow_udf(tessellate, ArrayType(PIECE_SCHEMA))


def make_cell_keys_udf(grid: Grid):
    """Create a UDF that returns the cell keys of a WKB geometry's pieces."""

    def list_cells(values):
        boundary = _rasterize_edges(extract_edges(decode_wkb(values)), grid, _EPSILON)
        boundary_idx, offset = expand_runs(boundary.inner + 1)
        row, cell = np.divmod(boundary.slot[boundary_idx] + offset, grid.width**2)
        return to_list_array(np.bincount(row, minlength=len(values)), pa.array(cell))

    return arrow_udf(list_cells, ArrayType(LongType()))


def make_locate_point_udf(
    grid: Grid, window: Box | None = None, sieve: CellBloomFilter | None = None
):
    """Create a UDF that maps a WKB point to an array with the coordinates, cell and subcell needed for a join.

    The array is empty for null, empty or malformed input, and for points outside ``window`` or in a
    cell rejected by the Bloom filter ``sieve``.
    """
    west, south, east, north = window or (-np.inf, -np.inf, np.inf, np.inf)

    def locate(values):
        x, y = decode_wkb(values).bounds()[:2]
        is_candidate = (x >= west) & (x <= east) & (y >= south) & (y <= north)
        if sieve:
            is_candidate[is_candidate] = sieve.passes(
                grid.cell(x[is_candidate], y[is_candidate])
            )
        x, y = x[is_candidate], y[is_candidate]
        subcell = grid.square(x, y)
        return to_list_array(
            is_candidate,
            to_struct_array(
                cell=grid.cell(x, y),
                touched=1 << subcell,
                square=subcell.astype(np.int32),
                x=x,
                y=y,
            ),
        )

    return arrow_udf(locate, ArrayType(POINT_LOCATION_SCHEMA))


@arrow_udf(
    ArrayType(
        StructType(
            [*double_fields(*ENDPOINT_FIELDS), StructField("turn", IntegerType())]
        )
    )
)
def signed_edges(values):
    """Return all edges of a WKB value, oriented northward; ``turn`` indicates which side is the polygon interior."""
    row, *fields = extract_edges(decode_wkb(values))
    return to_list_array(
        np.bincount(row, minlength=len(values)),
        to_struct_array(**dict(zip((*ENDPOINT_FIELDS, "turn"), fields))),
    )

"""Spatial intersection join: an equi-join on grid cells, a bitmask filter, and an exact test of the remaining pairs.

The side with fewer shapes is tessellated into pieces once (:func:`index_shapes`). The other side is
read, decoded and deduplicated once, and then split into two paths. A point lies in exactly one cell,
so its matches need no aggregation after the join. Other shapes can match an indexed row in several
cells; their edge pairs are exploded, and one aggregation both sums the intersection scores and leaves
a single row per pair. After a shuffle join that aggregation needs another shuffle, so in that case
simple single-cell shapes take the point path. Exact duplicates lie in the same cell, so the join's
shuffle can also co-locate them for deduplication. They are then shuffled and sorted only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    inline_outer,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    size,
    stack,
    when,
    xxhash64,
)

from galewire.functions import predicates
from galewire.functions.geometry import describe
from galewire.functions.pieces import (
    BOUNDS,
    PIECE_SCHEMA,
    POINT_LOCATION_SCHEMA,
    STORM_GRID,
    SINGLE_CELL_GRID,
    Box,
    CellBloomFilter,
    Grid,
    make_cell_keys_udf,
    make_tessellate_udf,
    make_locate_point_udf,
)
from galewire.operators.sizing import (
    MeasuredFrame,
    checkpoint,
    is_small,
    measure,
    quoted,
    repartition_if_small,
)
from galewire.operators.skew import (
    broadcast_or_salted_join,
    replicate_for_salts,
    join_on,
    salt_join_inputs,
    sample_rows,
)

# Administrative areas are larger than storms, so they use a coarser grid.
BOUNDARY_GRID = Grid(level=2)

# Column prefixes for the left and right piece's fields in a join.
OWN, OTHER = "_own_", "_other_"
# The id of an indexed row, and whether a left row has a shape; aggregates over matches may use both.
PARTNER, HAS_SHAPE = "_partner", "_has_shape"
_POINT_BYTES = 21
_PIECES_PER_SHAPE = 8
# A single-cell shape with few enough edges to test cheaply without exploding them.
_IS_SIMPLE = "size(_pieces) = 1 AND size(get(_pieces, 0).edges) <= 16"
_IN_ONE_CELL = f"size(_spots) > 0 OR {_IS_SIMPLE}"
_INTERSECTS_AGG_SQL = "sum(_term) != 0 AS _meets"

Key = str | Sequence[str] | None
# Joins the located points with the index, given the join type and condition.
_PointJoin = Callable[[str, Column], DataFrame]


@dataclass(frozen=True)
class ShapeIndex:
    """A materialized, measured index of tessellated rows. ``columns`` lists their attribute columns.

    A caller that needs only some of the matches of a single-cell left row can pass their pieces as
    ``local_pieces``. A join may then omit that row's other matches.
    """

    pieces: MeasuredFrame
    columns: list[str]
    grid: Grid
    extent: Box | None
    cells: CellBloomFilter
    local_pieces: MeasuredFrame | None = None


def with_pieces(
    df: DataFrame,
    pieces: Column | str,
    prefix: str,
    fields: Sequence[str] = PIECE_SCHEMA.names,
    outer: bool = False,
) -> DataFrame:
    """Explode to one row per piece, with its cell key in ``_cell`` and its other fields prefixed with ``prefix``."""
    names = ["_cell", *(prefix + name for name in fields[1:])]
    return df.select("*", (inline_outer if outer else inline)(pieces).alias(*names))


def index_shapes(
    shapes: DataFrame, grid: Grid = STORM_GRID, reach: float = 0.0, exact: bool = True
) -> ShapeIndex:
    """Build a reusable index for the right side of a join. All columns except the geometry are kept.

    An index with a ``reach`` only supports :func:`join_nearby_pieces`, and finds everything within that distance.
    With ``exact=False`` it stores no edges: each shape is expanded to whole squares.
    """
    with_ids = shapes.withColumn(PARTNER, monotonically_increasing_id())
    tessellate = make_tessellate_udf(grid, reach, for_points=exact and not reach)
    pieces = with_pieces(with_ids, tessellate("geometry"), OTHER).drop("geometry")
    if not exact:
        empty_arrays = {
            OTHER + name: array().cast(PIECE_SCHEMA[name].dataType)
            for name in ("edges", "lone")
        }
        pieces = pieces.withColumns(
            {OTHER + "filled": col(OTHER + "touched"), **empty_arrays}
        )
    bitmaps = CellBloomFilter.aggregates("_cell")
    measured = measure(
        pieces,
        **bitmaps,
        **{bound: expr(f"{bound[1:]}({OTHER}{bound})") for bound in BOUNDS},
    )
    extent = (
        tuple(measured.figures[bound] for bound in BOUNDS) if measured.rows else None
    )
    cell_filter = CellBloomFilter([measured.figures[name] for name in bitmaps])
    return ShapeIndex(
        measured,
        [name for name in shapes.columns if name != "geometry"],
        grid,
        extent,
        cell_filter,
    )


def prune_index(index: ShapeIndex, left: DataFrame) -> ShapeIndex:
    """Drop the pieces that no row of ``left`` can intersect, so that a small join shuffles less of the index.

    This scans ``left``, which should be materialized. The index is returned unchanged if it can be
    broadcast, or if pruning would itself require shuffling its pieces.
    """
    if index.pieces.fits_broadcast:
        return index
    left_pieces = with_pieces(
        left,
        make_tessellate_udf(index.grid, window=index.extent, sieve=index.cells)(
            "geometry"
        ),
        OWN,
    )
    cell_masks = measure(
        left_pieces.groupBy("_cell").agg(bit_or(OWN + "touched").alias(OWN + "touched"))
    )
    if not cell_masks.fits_broadcast:
        return index
    pruned = broadcast_or_salted_join(
        index.pieces.frame,
        cell_masks,
        "_cell",
        "semi",
        expr(predicates.masks_overlap(OWN, OTHER)),
    )
    return replace(index, pieces=measure(pruned))


def _key_columns(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key or ())


def deduplicate_by_key(df: DataFrame, key: Key) -> DataFrame:
    """Drop duplicate rows, assuming that ``key`` determines all other columns."""
    return repartition_if_small(df, *_key_columns(key)).dropDuplicates(
        _key_columns(key)
    )


def _intersection_terms(candidates: DataFrame, keep_seeds: bool = False) -> DataFrame:
    """Return one row for each ``_term`` that a pair of pieces adds to the intersection score of its geometries."""
    definite_match = predicates.definitely_intersects(OWN, OTHER)
    score = predicates.intersection_score("_e", "_f")
    return (
        candidates.selectExpr(
            "*", f"explode_outer(if({definite_match}, NULL, {OTHER}edges)) AS _f"
        )
        .selectExpr("*", f"explode_outer(if(_f IS NULL, NULL, {OWN}edges)) AS _e")
        .selectExpr(
            "*",
            f"stack(1, if(_f IS NULL, {predicates.INTERSECTION_WEIGHT}, {score})) AS _term",
        )
        .filter("_term != 0 OR _e.seed" if keep_seeds else "_term != 0")
    )


def aggregate_intersections(
    candidates: DataFrame, pair_keys: Sequence[str | Column], keep_seeds: bool = False
) -> DataFrame:
    """Aggregate pairs of pieces by ``pair_keys``, with ``_meets`` indicating whether their geometries intersect.

    Pairs with no nonzero term are dropped, unless ``keep_seeds`` retains those from a left shape's first cell.
    """
    return (
        _intersection_terms(candidates, keep_seeds)
        .groupBy(*pair_keys)
        .agg(expr(_INTERSECTS_AGG_SQL))
    )


def _row_digest(
    df: DataFrame, columns: Sequence[str], *extra_exprs: str
) -> dict[str, Column]:
    """Return a 128-bit hash of ``columns`` as two columns. xxhash64 skips nulls, so they are encoded separately."""
    dtypes = dict(df.dtypes)
    hash_inputs = list(extra_exprs)
    for name in columns:
        hash_inputs.append(
            f"to_json({quoted(name)})" if "map<" in dtypes[name] else quoted(name)
        )
        hash_inputs.append(
            f"string({quoted(name)})"
            if "<" in dtypes[name]
            else f"isnull({quoted(name)})"
        )
    return {
        f"_row_{seed}": expr(f"xxhash64({seed}, {', '.join(hash_inputs)})")
        for seed in (1, 2)
    }


def _is_point() -> Column:
    return octet_length("geometry").eqNullSafe(_POINT_BYTES)


def _locations_and_pieces(locations: Column, pieces: Column) -> Column:
    """Wrap both columns in a generator, so that filtering on either doesn't decode the geometry again."""
    return stack(lit(1), locations, pieces).alias("_spots", "_pieces")


def _location_fields() -> dict[str, Column]:
    """Return the location fields for a point, the piece fields for a simple shape, and nulls for other shapes."""
    location = get("_spots", 0)
    piece = when(expr(_IS_SIMPLE), get("_pieces", 0))
    return {
        "_cell": coalesce(location["cell"], piece["cell"]),
        OWN + "touched": coalesce(location["touched"], piece["touched"]),
        **{OWN + name: location[name] for name in ("square", "x", "y")},
        **{OWN + name: piece[name] for name in ("filled", "edges")},
    }


class _SpatialJoin:
    """Plan an inner, semi or left spatial join. A left join keeps non-matching candidates with null right columns."""

    def __init__(
        self,
        left: DataFrame,
        index: ShapeIndex,
        how: str,
        key: Key,
        many_points: bool,
        where: Column | None = None,
        on: Sequence[str] = (),
    ):
        self.index = index
        self.where = where
        self.on = list(on)
        self.many_points = many_points
        self.is_semi = how == "semi"
        self.is_outer = how == "left"
        self.keeps_copies = not key
        self.is_small = is_small(left)
        self.simple_as_points = many_points and not index.pieces.fits_broadcast
        self.point_partners = index.local_pieces or index.pieces
        self.is_point = _is_point() & lit(many_points)
        # Drop geometry outside the index's cells before any shuffle, except in a left join, which keeps every row.
        prune_options = (
            {} if self.is_outer else {"window": index.extent, "sieve": index.cells}
        )
        self.locate = make_locate_point_udf(index.grid, **prune_options)
        self.cut = make_tessellate_udf(index.grid, **prune_options)

        left_dtypes = {
            quoted(name): dtype
            for name, dtype in left.dtypes
            if name != "geometry" or self.is_semi
        }
        self.left_columns = [*left_dtypes, *["_copies"] * self.keeps_copies]
        self.carries_bytes = "binary" in left_dtypes.values()
        index_columns = [
            quoted(name) for name in (*index.columns, PARTNER) if name not in on
        ]
        self.right_columns = [] if self.is_semi else index_columns
        if isinstance(key, str):
            self.left = left.filter(isnotnull(key))
            self.ids = {quoted(key): col(key)}
        else:
            # Duplicates that must be kept are counted per input partition, so they stay evenly distributed.
            digest = (
                _row_digest(left, key)
                if key
                else _row_digest(left, left.columns, "spark_partition_id()")
            )
            self.left = left
            self.ids = {name: value.alias(name) for name, value in digest.items()}
        self.attributes = [name for name in self.left_columns if name not in self.ids]
        self.pairing = "left" if self.is_outer else "inner"

    def result(self, unique: bool = False, exact_copies: bool = False) -> DataFrame:
        by_cell = self.simple_as_points and exact_copies and not unique
        if by_cell:
            join_points, shapes = self._sides_by_cell()
        else:
            points, shapes = self._stored_sides() if unique else self._distinct_sides()
            join_points = partial(self._join_points, points)
            shapes = (
                shapes.filter(f"NOT ({_IS_SIMPLE})")
                if self.simple_as_points
                else shapes
            )
        by_id = by_cell and self.carries_bytes and not self.is_outer
        matches = (
            self._shape_matches_by_id(shapes) if by_id else self._shape_matches(shapes)
        )
        if self.many_points:
            matches = self._point_matches(join_points, self.simple_as_points).union(
                matches
            )
        if self.keeps_copies:
            matches = matches.withColumn(
                "_copies", explode(sequence(lit(1), "_copies"))
            )
        if self.is_outer:
            right_exprs = (
                f"if(_meets, {name}, NULL) AS {name}" for name in self.right_columns
            )
            return matches.selectExpr(*self.left_columns, HAS_SHAPE, *right_exprs).drop(
                "_copies"
            )
        return matches.filter("_meets").drop("_meets", "_copies", PARTNER)

    def placed_result(self, located: DataFrame, salts: DataFrame) -> DataFrame:
        """Return the intersecting pairs for left rows that are already decoded, deduplicated and salted."""
        if self.index.pieces.fits_broadcast:
            join_points = partial(self._join_cells, located, True)
        else:
            pieces = replicate_for_salts(self.index.pieces.frame, salts, ["_cell"])
            join_points = partial(join_on, located, pieces, ["_cell", "_salt"])
        return (
            self._point_matches(join_points, with_shapes=True)
            .filter("_meets")
            .drop("_meets", PARTNER)
        )

    def _decoded(self) -> DataFrame:
        """Decode the left rows into ``_spots`` (point locations) or ``_pieces`` (all other shapes)."""
        locations = (
            self.locate(when(self.is_point, col("geometry")))
            if self.many_points
            else array()
        )
        pieces = self.cut(when(~self.is_point, col("geometry")))
        values = [name for name in self.attributes if name != "_copies"]
        decoded = self.left.select(
            *self.ids.values(), *values, _locations_and_pieces(locations, pieces)
        )
        return (
            decoded
            if self.is_outer
            else decoded.filter("size(_spots) + size(_pieces) > 0")
        )

    def _distinct_sides(self) -> tuple[DataFrame, DataFrame]:
        """Return deduplicated points with ``_spots`` and shapes with ``_pieces``, using one scan and one shuffle."""
        # Shuffle first, so that the sort runs in evenly sized tasks rather than over each scan task's decoded output.
        deduplicated = self._shared(self._once(self._by_id(self._decoded())))
        points = (
            deduplicated.filter(_IN_ONE_CELL)
            if self.simple_as_points
            else deduplicated.drop("_pieces")
        )
        return points, deduplicated.filter("size(_spots) = 0").drop("_spots")

    def _sides_by_cell(self) -> tuple[_PointJoin, DataFrame]:
        """Return the point join function and the other shapes. Points are deduplicated and joined in one shuffle."""
        fields = _location_fields()
        complex_pieces = when(~expr(_IN_ONE_CELL), col("_pieces"))
        # The other shapes only need to be co-located with their duplicates.
        fields["_cell"] = coalesce(fields["_cell"], xxhash64(*self.ids))
        df = (
            self._decoded()
            .withColumns({**fields, "_pieces": complex_pieces})
            .drop("_spots")
        )
        if self.on and not self.is_outer:
            # Spark would infer this filter for only some branches, which would prevent exchange reuse.
            df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in self.on))
        sample = self._sampled_cells.filter("_as_point")
        df, pieces, keys = salt_join_inputs(
            df, self.point_partners.frame, ["_cell", *self.on], sample, list(self.ids)
        )
        df = self._shared(df.repartition(*keys), *keys)
        points = self._once(df.filter("_pieces IS NULL").drop("_pieces"), *keys)
        shapes = self._once(df.filter("_pieces IS NOT NULL"), *keys).drop(
            "_salt", *fields
        )
        return partial(join_on, points, pieces, keys), shapes

    def _stored_sides(self) -> tuple[DataFrame, DataFrame]:
        """Split materialized, unique rows into points and shapes. Only the shapes are shuffled."""
        points = self.left.filter(self.is_point).select(
            *self.left_columns, self.locate("geometry").alias("_spots")
        )
        shapes = self.left.filter(~self.is_point).select(
            *self.left_columns, self.cut("geometry").alias("_pieces")
        )
        shapes = self._shared(self._by_id(shapes))
        if self.simple_as_points:
            points = points.unionByName(
                shapes.filter(_IS_SIMPLE), allowMissingColumns=True
            )
        return points, shapes

    def _by_id(self, df: DataFrame) -> DataFrame:
        return (
            repartition_if_small(df, *self.ids, small=True)
            if self.is_small
            else df.repartition(*self.ids)
        )

    def _keys_and_values(
        self, df: DataFrame, partition_keys: Sequence[str]
    ) -> tuple[list[str], list[str]]:
        keys = list(dict.fromkeys([*map(quoted, partition_keys), *self.ids]))
        return keys, [quoted(name) for name in df.drop(*map(col, keys)).columns]

    def _shared(self, shuffled: DataFrame, *partition_keys: str) -> DataFrame:
        """Add a generator that blocks filter and projection pushdown, so that all branches reuse the shuffle."""
        keys, values = self._keys_and_values(shuffled, partition_keys)
        return shuffled.selectExpr(
            *keys, f"stack(1, {', '.join(values)}) AS ({', '.join(values)})"
        )

    def _once(self, shuffled: DataFrame, *partition_keys: str) -> DataFrame:
        """Deduplicate by id, with the row count in ``_copies``. Groups by ``partition_keys`` first to sort by them."""
        keys, values = self._keys_and_values(shuffled, partition_keys)
        first_values = (expr(f"first({name}) AS {name}") for name in values)
        return shuffled.groupBy(*keys).agg(*first_values, count("*").alias("_copies"))

    def _partner_columns(self) -> list[str | Column]:
        return [
            *self.right_columns,
            *[isnotnull("_cell").alias(HAS_SHAPE)] * self.is_outer,
        ]

    @cached_property
    def _sampled_cells(self) -> DataFrame:
        """Cell keys for detecting skew in a shuffle join, sampled before any decoding or shuffle."""
        sample = sample_rows(self.left).withColumn(
            "_cells", make_cell_keys_udf(self.index.grid)("geometry")
        )
        as_point = self.is_point | (size("_cells") == 1) & lit(self.simple_as_points)
        # A single-cell shape may take either path, depending on its edge count.
        path_flags = as_point.alias("_as_point"), (~self.is_point).alias("_as_shape")
        return checkpoint(
            sample.select(*self.on, *path_flags, explode("_cells").alias("_cell"))
        )

    def _condition(self, predicate: str) -> Column:
        return expr(predicate) if self.where is None else self.where & expr(predicate)

    def _join_cells(
        self, located: DataFrame, for_points: bool, how: str, condition: Column
    ) -> DataFrame:
        pieces = self.point_partners if for_points else self.index.pieces
        sample = (
            None
            if pieces.fits_broadcast
            else self._sampled_cells.filter("_as_point" if for_points else "_as_shape")
        )
        return broadcast_or_salted_join(
            located, pieces, ["_cell", *self.on], how, condition, sample
        )

    def _join_points(self, points: DataFrame, how: str, condition: Column) -> DataFrame:
        if self.simple_as_points:
            located = points.withColumns(_location_fields()).drop("_spots", "_pieces")
        else:
            located = with_pieces(points, "_spots", OWN, POINT_LOCATION_SCHEMA.names)
        return self._join_cells(located, True, how, condition)

    def _point_tests(self, edges: str, with_shapes: bool) -> tuple[str, str]:
        """Return SQL for the fast test, and for the exact test against the indexed ``edges`` when that is null."""
        fast_test = predicates.fast_point_in_piece(OWN, OTHER)
        exact_test = predicates.covers(edges, OWN)
        if not with_shapes:
            return fast_test, exact_test
        fast_test = f"""CASE
            WHEN {OWN}edges IS NULL THEN {fast_test}
            WHEN NOT {predicates.masks_overlap(OWN, OTHER)} THEN false
            WHEN {predicates.definitely_intersects(OWN, OTHER)} THEN true
        END"""
        return (
            fast_test,
            f"if({OWN}edges IS NULL, {exact_test}, {predicates.total_intersection_score(OWN + 'edges', edges)} != 0)",
        )

    def _point_matches(self, join_points: _PointJoin, with_shapes: bool) -> DataFrame:
        fast_test, exact_test = self._point_tests(
            OTHER + "edges" if self.is_semi else "_edges", with_shapes
        )
        if self.is_semi:
            intersects = f"coalesce({fast_test}, {exact_test})"
            return join_points("semi", self._condition(intersects)).selectExpr(
                *self.left_columns, "true AS _meets"
            )
        # The generators keep the exact test's lambda out of the join, so that the join can use whole-stage codegen.
        intersects = expr(f"coalesce(_verdict, {exact_test}) AS _meets")
        return (
            join_points(
                self.pairing, self._condition(predicates.masks_overlap(OWN, OTHER))
            )
            .selectExpr("*", f"stack(1, {fast_test}) AS _verdict")
            .selectExpr(
                "*", f"stack(1, if(_verdict IS NULL, {OTHER}edges, NULL)) AS _edges"
            )
            .select(*self.left_columns, *self._partner_columns(), intersects)
        )

    def _shape_candidates(self, shapes: DataFrame) -> DataFrame:
        condition = self._condition(predicates.masks_overlap(OWN, OTHER))
        return self._join_cells(
            with_pieces(shapes, "_pieces", OWN, outer=True),
            False,
            self.pairing,
            condition,
        )

    def _with_attributes(self, pairs: DataFrame, shapes: DataFrame) -> DataFrame:
        return pairs.join(
            shapes.select(*self.ids, *self.attributes).hint("merge"),
            pairs.columns[: len(self.ids)],
        )

    def _shape_matches(self, shapes: DataFrame) -> DataFrame:
        candidates = self._shape_candidates(shapes)
        # Narrow attributes go in the grouping key. Geometries would be hashed per edge, so they are joined back later.
        group_columns = [] if self.carries_bytes else self.attributes
        pairs = aggregate_intersections(
            candidates,
            [*self.ids, *group_columns, *self._partner_columns()],
            keep_seeds=self.is_outer,
        )
        if self.carries_bytes:
            pairs = self._with_attributes(pairs, shapes)
        return pairs.select(
            *self.left_columns,
            *self.right_columns,
            *[HAS_SHAPE] * self.is_outer,
            "_meets",
        )

    def _shape_matches_by_id(self, shapes: DataFrame) -> DataFrame:
        """Inner-join shapes with binary columns. The score aggregation and the attribute join share one shuffle."""
        # The shapes are read twice. Repartition them first, so they are filtered from the shuffled points only once.
        shapes = self._shared(shapes.repartition(*self.ids))
        terms = _intersection_terms(self._shape_candidates(shapes)).repartition(
            *self.ids
        )
        first_values = (
            expr(f"first({name}) AS {name}")
            for name in self.right_columns
            if name != quoted(PARTNER)
        )
        pairs = terms.groupBy(*self.ids, PARTNER).agg(
            *first_values, expr(_INTERSECTS_AGG_SQL)
        )
        return self._with_attributes(pairs, shapes).select(
            *self.left_columns, *self.right_columns, "_meets"
        )


def intersecting_pairs(
    left: DataFrame,
    index: ShapeIndex,
    key: Key = None,
    where: Column | None = None,
    on: Sequence[str] = (),
    many_points: bool = True,
    unique: bool = False,
    exact_copies: bool = False,
) -> DataFrame:
    """Return one row for each left row and indexed row that intersect, with the attributes of both.

    ``key`` is a non-null column, or a list of any columns. Left rows are deduplicated on it; without
    a key, duplicates are kept. Set ``unique`` for materialized rows with a unique key to save a
    shuffle. With a large index, ``exact_copies`` also saves one: set it when rows with the same key
    are guaranteed to be identical in the geometry and all other columns.

    Pairs must also match on the ``on`` columns and satisfy ``where``, which is evaluated first.
    ``many_points`` never changes the result: disable it for a simpler plan when there are few points.
    """
    join = _SpatialJoin(left, index, "inner", key, many_points, where, on)
    return join.result(unique and isinstance(key, str), exact_copies)


def intersecting_pairs_with_duplicates(
    left: DataFrame, index: ShapeIndex, key: str
) -> DataFrame:
    """Like :func:`intersecting_pairs` for materialized rows, but exact duplicates may produce duplicate pairs.

    This avoids shuffling all points when a later step deduplicates anyway.
    """
    return _SpatialJoin(left, index, "inner", key, many_points=True).result(unique=True)


def spatial_semi_join(
    left: DataFrame, index: ShapeIndex, key: Key = None, many_points: bool = True
) -> DataFrame:
    """Return the left rows that intersect at least one indexed row. See :func:`intersecting_pairs` for the options."""
    return _SpatialJoin(left, index, "semi", key, many_points).result()


def aggregate_matches(
    left: DataFrame,
    index: ShapeIndex,
    key: Key,
    *aggregates: Column,
    where: Column | None = None,
    on: Sequence[str] = (),
    many_points: bool = True,
    exact_copies: bool = False,
) -> DataFrame:
    """Return each left row once, without its geometry, with aggregates over the indexed rows that it intersects.

    The aggregates may also receive rows of nulls, so they must ignore nulls as ``count(column)`` does.
    """
    matches = _SpatialJoin(left, index, "left", key, many_points, where, on).result(
        exact_copies=exact_copies
    )
    return matches.groupBy(*left.drop("geometry").columns).agg(*aggregates)


def split_single_cell_rows(df: DataFrame, grid: Grid) -> tuple[DataFrame, DataFrame]:
    """Split into points and simple shapes, each decoded within its single ``_cell``, and all other rows unchanged."""
    locate = make_locate_point_udf(grid)
    tessellate = make_tessellate_udf(grid)
    decoded_columns = locate(when(_is_point(), col("geometry"))), tessellate(
        when(~_is_point(), col("geometry"))
    )
    decoded = df.select("*", _locations_and_pieces(*decoded_columns))
    located = (
        decoded.filter(_IN_ONE_CELL)
        .withColumns(_location_fields())
        .drop("geometry", "_spots", "_pieces")
    )
    return located, decoded.filter(~_is_point() & ~expr(_IN_ONE_CELL)).drop(
        "_spots", "_pieces"
    )


def single_cell_pairs(
    located: DataFrame,
    salts: DataFrame,
    index: ShapeIndex,
    key: str,
    where: Column | None = None,
) -> DataFrame:
    """Like :func:`intersecting_pairs` for distinct rows decoded by :func:`split_single_cell_rows` on the index's grid.

    Each row has a ``_salt``: 0, or less than the ``_salts`` count that ``salts`` lists for its ``_cell``.
    If the rows are bucketed by cell and salt, only the index is shuffled.
    """
    attributes = located.drop("_salt", *_location_fields())
    return _SpatialJoin(
        attributes, index, "inner", key, many_points=True, where=where
    ).placed_result(located, salts)


def tessellate_left(left: DataFrame, index: ShapeIndex, key: Key) -> DataFrame:
    """Tessellate the left rows on the index's grid and deduplicate by key, for metrics beyond an intersection test."""
    tessellated = left.withColumn(
        "geometry", make_tessellate_udf(index.grid, window=index.extent)("geometry")
    )
    return with_pieces(
        deduplicate_by_key(tessellated, key), "geometry", OWN, outer=True
    ).drop("geometry")


def join_nearby_pieces(
    pieces: DataFrame, index: ShapeIndex, left: DataFrame
) -> DataFrame:
    """Join each piece of ``left`` (see :func:`tessellate_left`) to every indexed piece that shares a square with it."""
    sample = sample_rows(left).select(
        explode(make_cell_keys_udf(index.grid)("geometry")).alias("_cell")
    )
    return broadcast_or_salted_join(
        pieces,
        index.pieces,
        "_cell",
        "inner",
        expr(predicates.masks_overlap(OWN, OTHER)),
        sample,
    )


def choose_grid(shapes: DataFrame) -> Grid:
    """Return the finest grid, up to the storm grid, that keeps the index size proportional to the input size."""
    width, height = (f"least(shape.{axis}max - shape.{axis}min, 360)" for axis in "xy")
    terms = (
        f"{width} * {height}",
        f"{width} + {height}",
        f"{_PIECES_PER_SHAPE} + shape.vertex_count / 2",
    )
    sums = (
        f"coalesce(sum({term}) FILTER (WHERE shape.vertex_count > 0), 0)"
        for term in terms
    )
    area, half_perimeter, max_pieces = (
        shapes.select(describe("geometry").alias("shape")).selectExpr(*sums).first()
    )
    grids = (
        Grid(level) for level in range(STORM_GRID.level, SINGLE_CELL_GRID.level, -1)
    )
    return next(
        (
            grid
            for grid in grids
            if area / grid.size**2 + half_perimeter / grid.size <= max_pieces
        ),
        SINGLE_CELL_GRID,
    )


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    left_geometry: str = "geometry",
    right_geometry: str = "geometry",
    grid: Grid | None = None,
) -> DataFrame:
    """Inner-join any two tables where their WKB geometries intersect, returning each pair of rows exactly once.

    The result has the non-geometry columns of both, in order. To keep a geometry as well, copy it to
    another column first. Pass the table with fewer rows as ``right``.
    """
    output_columns, sides = [], []
    for table, geometry in ((left, left_geometry), (right, right_geometry)):
        attributes = [name for name in table.columns if name != geometry]
        aliases = (
            f"{quoted(name)} AS column_{i}"
            for i, name in enumerate(attributes, len(output_columns))
        )
        sides.append(table.selectExpr(*aliases, f"{quoted(geometry)} AS geometry"))
        output_columns += attributes
    return intersecting_pairs(
        sides[0],
        index_shapes(repartition_if_small(sides[1]), grid or choose_grid(sides[1])),
    ).toDF(*output_columns)

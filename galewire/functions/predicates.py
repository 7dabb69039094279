"""Spark SQL expression builders for planar predicates and distances between grid pieces.

Every function takes and returns SQL strings, so an expression can be used as a join condition or as
a SQL function body. Pieces are referenced by field prefix: ``"a."`` for a struct, or ``"a_"`` for flat
columns. Geometries include their boundaries, so touching counts as intersecting. Hole interiors are excluded.
"""

from __future__ import annotations

# Score for a definite intersection. It exceeds any sum of winding terms.
INTERSECTION_WEIGHT = 2**30


def orientation(edge: str, x: str, y: str) -> str:
    """Compute the cross product: positive if the point is left of the edge, zero if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def boxes_intersect(a: str, b: str) -> str:
    return f"({a}xmin <= {b}xmax AND {b}xmin <= {a}xmax AND {a}ymin <= {b}ymax AND {b}ymin <= {a}ymax)"


def masks_overlap(a: str, b: str) -> str:
    return f"(({a}touched & {b}touched) != 0)"


def definitely_intersects(a: str, b: str) -> str:
    """Test whether either piece intersects a subcell that the other fully covers."""
    return f"((({a}touched & {b}filled) | ({b}touched & {a}filled)) != 0)"


def _winding_term(edge: str, x: str, y: str) -> str:
    return f"""CASE
        WHEN {y} >= {edge}.y2 THEN {edge}.north
        WHEN {y} < {edge}.y1 THEN {edge}.south
        WHEN {orientation(edge, x, y)} > 0 THEN {edge}.west
        ELSE {edge}.east
    END"""


def fast_point_in_piece(point: str, piece: str) -> str:
    """Test whether a located point intersects a piece in the same cell; null means fall back to :func:`covers`."""
    signed_idx = f"{piece}lone[{point}square]"
    return f"""CASE
        WHEN NOT {masks_overlap(point, piece)} THEN false
        WHEN ({point}touched & {piece}filled) != 0 THEN true
        WHEN {signed_idx} != 0 THEN {signed_idx} * {orientation(f"{piece}edges[abs({signed_idx}) - 1]", f"{point}x", f"{point}y")} >= 0
    END"""


def covers(edges: str, point: str) -> str:
    """Test whether a located point lies on one of a piece's edges or has a nonzero winding number."""
    x, y = f"{point}x", f"{point}y"
    in_x_range = f"{x} >= least(e.x1, e.x2) AND {x} <= greatest(e.x1, e.x2)"
    return f"""(aggregate({edges}, 0L, (sum, e) -> sum + CASE
        WHEN {y} > e.y2 THEN e.north
        WHEN {y} < e.y1 THEN e.south
        WHEN {in_x_range} AND {orientation("e", x, y)} = 0 THEN {INTERSECTION_WEIGHT}
        ELSE {_winding_term("e", x, y)}
    END) != 0)"""


def _straddles(edge: str, other: str) -> str:
    endpoint_signs = (
        f"signum({orientation(other, f'{edge}.x{end}', f'{edge}.y{end}')})"
        for end in (1, 2)
    )
    return " * ".join(endpoint_signs) + " <= 0"


def edges_intersect(e: str, f: str) -> str:
    return f"""({e}.y1 <= {f}.y2 AND {f}.y1 <= {e}.y2
        AND least({e}.x1, {e}.x2) <= greatest({f}.x1, {f}.x2) AND least({f}.x1, {f}.x2) <= greatest({e}.x1, {e}.x2)
        AND {_straddles(e, f)} AND {_straddles(f, e)})"""


def intersection_score(e: str, f: str) -> str:
    """Score an edge pair. The sum over all pairs in all shared cells is 0 unless the geometries intersect.

    Geometries intersect when two edges intersect, or when a seed of one has a nonzero winding number in the other.
    """
    seed_terms = (
        f"if({a}.seed, {_winding_term(b, f'{a}.x1', f'{a}.y1')}, 0)"
        for a, b in ((e, f), (f, e))
    )
    return (
        f"if({edges_intersect(e, f)}, {INTERSECTION_WEIGHT}, {' + '.join(seed_terms)})"
    )


def total_intersection_score(edges: str, other_edges: str) -> str:
    """Sum :func:`intersection_score` over all edge pairs of two pieces."""
    inner_sum = f"aggregate({other_edges}, sum, (part, f) -> part + {intersection_score('e', 'f')})"
    return f"aggregate({edges}, 0L, (sum, e) -> {inner_sum})"


def pieces_intersect(a: str, b: str) -> str:
    """Test two pieces in the same cell for intersection. Intersecting geometries match in at least one shared cell.

    Unlike :func:`definitely_intersects`, this is also valid when ``b`` was tessellated with a nonzero ``reach``.
    """
    total_score = total_intersection_score(f"{a}edges", f"{b}edges")
    return f"""CASE
        WHEN NOT {masks_overlap(a, b)} THEN false
        WHEN ({a}touched & {b}filled) != 0 THEN true
        WHEN size({a}edges) = 0 THEN array_contains({b}edges.seed, true)
        ELSE {total_score} != 0
    END"""


def distance_to_edge(edge: str, x: str, y: str) -> str:
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    return f"""CASE
        WHEN ({x} - {edge}.x1) * {dx} + ({y} - {edge}.y1) * {dy} <= 0 THEN hypot({x} - {edge}.x1, {y} - {edge}.y1)
        WHEN ({x} - {edge}.x2) * {dx} + ({y} - {edge}.y2) * {dy} >= 0 THEN hypot({x} - {edge}.x2, {y} - {edge}.y2)
        ELSE abs({orientation(edge, x, y)}) / hypot({dx}, {dy})
    END"""


def distance_between_edges(e: str, f: str) -> str:
    """Compute the minimum distance between two non-intersecting edges."""
    distance_args = (
        (edge, f"{other}.x{end}", f"{other}.y{end}")
        for edge, other in ((e, f), (f, e))
        for end in (1, 2)
    )
    return f"least({', '.join(distance_to_edge(*args) for args in distance_args)})"

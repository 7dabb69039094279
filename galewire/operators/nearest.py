"""Find each member's nearest site outside its group, at any distance, by descending a tree of cells.

A radius search would pair every member of a dense group with every site around it. Instead, each
member prunes the cells whose minimum distance exceeds the maximum distance to another cell
that contains a site outside the group (Roussopoulos, Kelley and Vincent, SIGMOD 1995).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, sequence, shiftright

from galewire.functions.places import Z_ORDER_BITS, z_order_index
from galewire.operators.sizing import checkpoint, measure, repartition_if_small
from galewire.operators.skew import broadcast_or_salted_join

# Each level splits a cell 4 by 4. The descent ends once no cell has more than _LEAF_POSITIONS distinct positions.
_STEP_BITS = 4
_LEAF_POSITIONS = 64
_MAX_DEPTH = Z_ORDER_BITS // _STEP_BITS

_MIN_SQUARED_DISTANCE_SQL = "power(greatest(xmin - x, x - xmax, 0), 2) + power(greatest(ymin - y, y - ymax, 0), 2)"
_MAX_SQUARED_DISTANCE_SQL = (
    "power(greatest(x - xmin, xmax - x), 2) + power(greatest(y - ymin, ymax - y), 2)"
)


def _cell_at(depth: int | str) -> str:
    """Return SQL for the cell id at ``depth``: a Z-order prefix with a leading 1 bit to keep ids unique across depths."""
    return f"shiftright(place | shiftleft(1L, {Z_ORDER_BITS}), {Z_ORDER_BITS} - {_STEP_BITS} * {depth})"


def _explode_cells(df: DataFrame, max_depth: int) -> DataFrame:
    exploded = df.withColumn("depth", explode(sequence(lit(1), lit(max_depth))))
    return exploded.withColumn("cell", expr(_cell_at("depth")))


def nearest_site_outside_group(members: DataFrame, sites: DataFrame) -> DataFrame:
    """Find the ``nearest`` site outside the group, and its ``distance``, for each ``group`` and ``site`` of ``members``.

    ``sites`` has one row per ``site`` with ``x`` and ``y``. Ties are broken by the smallest site id, and both
    results are null if the group contains every site.
    """
    sites = measure(sites.withColumn("place", z_order_index("x", "y")))
    members = checkpoint(
        broadcast_or_salted_join(members.select("group", "site"), sites, "site")
    )
    positions = sites.frame.groupBy("place", "x", "y").count()
    bounds = (
        expr(f"{bound}({axis}) AS {axis}{bound}")
        for bound in ("min", "max")
        for axis in "xy"
    )
    cells = _explode_cells(positions, _MAX_DEPTH).groupBy("depth", "cell")
    tree = measure(
        cells.agg(
            count("*").alias("positions"), F.sum("count").alias("sites"), *bounds
        ),
        crowded=expr(f"max(if(positions > {_LEAF_POSITIONS}, depth, 0))"),
    )
    leaf_depth = min((tree.figures["crowded"] or 0) + 1, _MAX_DEPTH)
    tree_nodes = tree.frame.filter(col("depth") <= leaf_depth).drop(
        "depth", "positions"
    )
    children = measure(tree_nodes.withColumn("parent", shiftright("cell", _STEP_BITS)))
    member_counts = measure(
        _explode_cells(members, leaf_depth)
        .groupBy("group", "cell")
        .agg(count("*").alias("taken"))
    )

    member_cols = ["group", "site", "x", "y"]
    frontier = repartition_if_small(
        members.selectExpr(*member_cols, "1L AS parent"), "group", "site"
    )
    for _ in range(leaf_depth):
        child_cells = broadcast_or_salted_join(
            broadcast_or_salted_join(frontier, children, "parent"),
            member_counts,
            ["group", "cell"],
            "left",
        )
        eligible_cells = child_cells.filter("NOT taken <=> sites")
        with_bound = eligible_cells.withColumn(
            "bound",
            F.min(expr(_MAX_SQUARED_DISTANCE_SQL)).over(
                Window.partitionBy("group", "site")
            ),
        )
        frontier = with_bound.filter(
            f"{_MIN_SQUARED_DISTANCE_SQL} <= bound"
        ).selectExpr(*member_cols, "cell AS parent")
        if not (children.fits_broadcast and member_counts.fits_broadcast):
            frontier = checkpoint(frontier)
    leaves = checkpoint(frontier.withColumnRenamed("parent", "cell"))

    leaf_sites = sites.frame.selectExpr(
        "site", "x AS other_x", "y AS other_y", f"{_cell_at(leaf_depth)} AS cell"
    )
    nearby_sites = broadcast_or_salted_join(
        leaf_sites, leaves.select("group", "cell").distinct(), "cell"
    )
    non_members = nearby_sites.join(members, ["group", "site"], "anti")
    candidates = non_members.groupBy("group", "cell", "other_x", "other_y").agg(
        F.min("site").alias("other")
    )
    nearest_sql = "min(if(other IS NULL, NULL, (power(x - other_x, 2) + power(y - other_y, 2) AS square, other))) AS best"
    best_matches = (
        broadcast_or_salted_join(leaves, candidates, ["group", "cell"], "left")
        .groupBy("group", "site")
        .agg(expr(nearest_sql))
    )
    nearest = best_matches.selectExpr(
        "group", "site", "best.other AS nearest", "sqrt(best.square) AS distance"
    )
    return members.select("group", "site").join(nearest, ["group", "site"], "left")

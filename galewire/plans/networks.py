"""Graph analysis of the power grid: connected components, distance to generators and tornado islanding.

A line connects its junctions, the first and last vertex of each of its LineStrings. Endpoints with equal
coordinates share a junction; lines that only cross are not connected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from galewire.functions.geometry import decode, encode
from galewire.functions.places import z_order_index
from galewire.operators.components import connected_components
from galewire.operators.contacts import dense_pairs
from galewire.operators.failures import ROOT, find_disconnected_nodes
from galewire.operators.paths import shortest_distances
from galewire.operators.sizing import MeasuredFrame, checkpoint, measure
from galewire.operators.skew import broadcast_or_salted_join
from galewire.operators.spatial_join import (
    index_shapes,
    deduplicate_by_key,
    spatial_semi_join,
)
from galewire.plans import scope
from galewire.session import run_concurrently
from galewire.sources.tables import Sources


def get_line_endpoints(sources: Sources) -> DataFrame:
    """Return one row per ``line`` endpoint: its ``junction`` key, ``x``, ``y`` and the line's ``first`` junction key."""
    lines_df = deduplicate_by_key(
        scope.assets(sources, ["power_line"]).selectExpr(
            "asset_id AS line", "geometry"
        ),
        "line",
    )
    paths_df = lines_df.withColumn("shape", decode("geometry")).selectExpr(
        "line",
        "get(flatten(flatten(shape.coordinates)), 0) AS start",
        "explode(if(shape.type LIKE '%LineString', flatten(shape.coordinates), NULL)) AS path",
    )

    def to_junction_key(vertex: str) -> str:
        """Build the SQL for a vertex's key. Adding 0 normalizes -0.0 to 0.0; the cast to string is lossless."""
        return f"concat({vertex}[0] + 0D, ',', {vertex}[1] + 0D)"

    endpoints_df = paths_df.selectExpr(
        "line", "start", "explode(array(path[0], element_at(path, -1))) AS end"
    )
    return checkpoint(
        endpoints_df.selectExpr(
            "line",
            f"{to_junction_key('start')} AS first",
            f"{to_junction_key('end')} AS junction",
            "end[0] AS x",
            "end[1] AS y",
        )
    )


def join_stations_to_junctions(sources: Sources, endpoints_df: DataFrame) -> DataFrame:
    """Join each substation and generator to every ``junction`` that it intersects."""
    point = encode(lit("Point"), expr("array(array(array(array(x, y))))"))
    junctions_df = endpoints_df.select("junction", point.alias("geometry"))
    stations_df = scope.assets(sources, ["substation", "generator"]).select(
        "asset_id", "asset_class", "geometry"
    )
    return checkpoint(dense_pairs(junctions_df, "junction", stations_df, "asset_id"))


def grid_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line to a connected component, with the component's total and tornado-exposed line counts."""
    sources = Sources(spark, data_dir)
    endpoints_df = get_line_endpoints(sources)
    components_df = connected_components(
        endpoints_df.selectExpr("first AS src", "junction AS dst")
    )
    tornado_index = index_shapes(
        scope.warnings(sources, types=["TO"]).select("geometry")
    )
    exposed_df = spatial_semi_join(
        scope.assets(sources, ["power_line"]).select("asset_id", "geometry"),
        tornado_index,
        "asset_id",
    )
    lines_df = broadcast_or_salted_join(
        endpoints_df.selectExpr("line AS asset_id", "first AS node").distinct(),
        components_df,
        "node",
    )
    lines_df = checkpoint(
        lines_df.join(
            exposed_df.selectExpr("asset_id", "true AS exposed"), "asset_id", "left"
        )
    )
    networks_df = lines_df.groupBy("component").agg(
        F.min("asset_id").alias("network_id"),
        count("*").alias("network_lines"),
        count("exposed").alias("exposed_lines"),
    )
    return broadcast_or_salted_join(
        lines_df.select("asset_id", "component"), networks_df, "component"
    ).drop("component")


def substation_hops_to_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each substation's hop count (number of lines) to the nearest generator and its tornado exposure count."""
    sources = Sources(spark, data_dir)
    endpoints_df = get_line_endpoints(sources)
    stations_df = join_stations_to_junctions(sources, endpoints_df)
    # Model lines as nodes too, to avoid an edge between every pair of a line's junctions. One hop is then two edges.
    edges_df = endpoints_df.select(
        expr("concat('line ', line) AS src"), col("junction").alias("dst"), "x", "y"
    )
    generator_nodes_df = stations_df.filter("asset_class = 'generator'").selectExpr(
        "junction AS node"
    )
    distances_df = shortest_distances(
        edges_df.withColumn("place", z_order_index("x", "y")),
        generator_nodes_df,
        "place",
    )
    substation_nodes_df = stations_df.filter("asset_class = 'substation'").selectExpr(
        "asset_id", "junction AS node"
    )
    hops_df = (
        broadcast_or_salted_join(substation_nodes_df, distances_df, "node")
        .groupBy("asset_id")
        .agg(expr("int(min(distance) div 2) AS hops"))
    )
    exposure_df = scope.count_exposures_per_asset(
        scope.assets(sources, ["substation"]), scope.warnings(sources, types=["TO"])
    )
    return exposure_df.join(hops_df, "asset_id", "left").select(
        "asset_id", "hops", "tornado_exposures"
    )


def _build_energized_grid(sources: Sources) -> tuple[DataFrame, MeasuredFrame]:
    """Return the edges and substation nodes reachable from ``ROOT``, a virtual node linked to all generator junctions."""
    endpoints_df = get_line_endpoints(sources)
    stations_df = join_stations_to_junctions(sources, endpoints_df)
    root_edges_df = stations_df.filter("asset_class = 'generator'").select(
        lit(None), "junction", lit(ROOT)
    )
    edges_df = (
        endpoints_df.filter("first != junction")
        .selectExpr("line AS edge", "first AS src", "junction AS dst")
        .union(root_edges_df)
    )
    energized_nodes = measure(
        connected_components(edges_df).filter(col("component") == ROOT).select("node")
    )
    energized_edges_df = broadcast_or_salted_join(
        edges_df.withColumn("node", col("src")), energized_nodes, "node", "semi"
    ).drop("node")
    substation_nodes_df = stations_df.filter("asset_class = 'substation'").selectExpr(
        "asset_id", "junction AS node"
    )
    return energized_edges_df, measure(
        broadcast_or_salted_join(substation_nodes_df, energized_nodes, "node", "semi")
    )


def tornado_islanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indirect exposure: substations disconnected from all generators if one observed tornado's exposed lines fail."""
    sources = Sources(spark, data_dir)
    grid_assets_df = scope.assets(sources, scope.GRID_CLASSES)
    tornadoes_df = scope.observed_tornadoes(sources)
    (edges_df, substation_nodes), exposed_df = run_concurrently(
        spark,
        lambda: _build_energized_grid(sources),
        lambda: checkpoint(
            scope.exposure_pairs(
                grid_assets_df, tornadoes_df, "asset_class", "warning_id"
            )
        ),
    )
    failures_df = exposed_df.filter("asset_class = 'power_line'").selectExpr(
        "warning_id AS scenario", "asset_id AS edge"
    )
    disconnected_df = find_disconnected_nodes(edges_df, failures_df).withColumnRenamed(
        "scenario", "warning_id"
    )
    # A substation is islanded when all of its previously energized nodes are disconnected.
    disconnected_counts_df = (
        broadcast_or_salted_join(disconnected_df, substation_nodes, "node")
        .groupBy("warning_id", "asset_id")
        .count()
    )
    islanded_df = disconnected_counts_df.join(
        substation_nodes.frame.groupBy("asset_id").count(), ["asset_id", "count"]
    )
    return islanded_df.join(exposed_df, ["warning_id", "asset_id"], "left").selectExpr(
        "warning_id", "asset_id", "asset_class IS NOT NULL AS under_warning"
    )

"""Unweighted multi-source shortest paths, for graphs whose paths are too long for one shuffle per hop."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, spark_partition_id

from galewire.functions.wkb import expand_runs, offsets
from galewire.operators.sizing import checkpoint, measure, task_edge_limit

_UNREACHED = np.iinfo(np.int64).max


def _bfs_block(edges: pa.Table, ports: pa.Table) -> pa.Table:
    """Run a level-synchronous BFS over one block. Each port enters the frontier at its known distance."""
    endpoints = pa.chunked_array(
        edges["src"].chunks + edges["dst"].chunks, edges["src"].type
    )
    nodes = endpoints.unique()
    endpoint_indices = pc.index_in(endpoints, nodes).to_numpy()
    neighbours = np.roll(endpoint_indices, len(edges))[np.argsort(endpoint_indices)]
    degree = np.bincount(endpoint_indices)
    indptr = offsets(degree)
    known_ports = ports.drop_null().sort_by("distance")
    seeds = pc.index_in(known_ports["node"], nodes).to_numpy()
    seed_distances = known_ports["distance"].to_numpy()

    distances = np.full(len(nodes), _UNREACHED)
    frontier = seeds[:0]
    level = 0
    seed_end = 0
    while len(frontier) or seed_end < len(seeds):
        level = level + 1 if len(frontier) else seed_distances[seed_end]
        frontier_idx, edge_offset = expand_runs(degree[frontier])
        seed_start = seed_end
        seed_end = np.searchsorted(seed_distances, level, "right")
        reached = np.concatenate(
            [
                neighbours[indptr[frontier[frontier_idx]] + edge_offset],
                seeds[seed_start:seed_end],
            ]
        )
        frontier = np.unique(reached[distances[reached] == _UNREACHED])
        distances[frontier] = level
    result = pa.table(
        {
            "node": nodes,
            "distance": distances,
            "is_port": pc.is_in(nodes, ports["node"].combine_chunks()),
        }
    )
    return result.filter(distances != _UNREACHED)


def shortest_distances(
    edges: DataFrame, sources: DataFrame, locality_col: str
) -> DataFrame:
    """Return the hop ``distance`` from the nearest source ``node`` to every reachable ``node``.

    The undirected edges (``src``, ``dst``) are range-partitioned by ``locality_col`` into blocks of
    bounded size, at least one per core. Each iteration runs a BFS over whole blocks from their *ports*:
    the source nodes and the boundary nodes shared between blocks. Iteration stops when no port's distance
    decreases, so the number of iterations scales with the number of blocks that a path crosses.
    """
    spark = edges.sparkSession
    measured = measure(edges)
    num_blocks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(measured.rows / task_edge_limit(spark)),
    )
    partitioned = measured.frame.repartitionByRange(
        num_blocks, locality_col, "src", "dst"
    )
    blocks = checkpoint(
        partitioned.select(spark_partition_id().alias("block"), "src", "dst")
    )
    output_schema = f"node {edges.schema['src'].dataType.simpleString()}, distance bigint, is_port boolean"

    def run_bfs(block_edges: DataFrame, port_distances: DataFrame) -> DataFrame:
        block_ports = port_distances.selectExpr(
            "explode(blocks) AS port_block", "node", "distance"
        )
        grouped_edges = block_edges.repartition(num_blocks, "block").groupBy("block")
        return grouped_edges.cogroup(block_ports.groupBy("port_block")).applyInArrow(
            _bfs_block, output_schema
        )

    block_nodes = blocks.selectExpr("block", "explode(array(src, dst)) AS node")
    seeded = block_nodes.unionByName(
        sources.selectExpr("node", "0L AS distance"), allowMissingColumns=True
    )
    # Both a node's block set and the collected list of active blocks are bounded by the number of blocks.
    nodes = seeded.groupBy("node").agg(
        collect_set("block").alias("blocks"), F.min("distance").alias("distance")
    )
    ports = nodes.filter("size(blocks) > 1 OR distance = 0").selectExpr(
        "*", "distance = 0 AS is_news"
    )
    while True:
        ports = checkpoint(ports)
        active_blocks = [
            block
            for (block,) in ports.filter("is_news")
            .select(explode("blocks"))
            .distinct()
            .collect()
        ]
        if not active_blocks:
            return (
                run_bfs(blocks, ports)
                .groupBy("node")
                .agg(F.min("distance").alias("distance"))
            )
        active_ports = ports.withColumn(
            "blocks", F.filter("blocks", lambda block: block.isin(active_blocks))
        )
        reached_ports = run_bfs(
            blocks.filter(col("block").isin(active_blocks)), active_ports
        ).filter("is_port")
        candidate_distances = reached_ports.groupBy("node").agg(
            F.min("distance").alias("offer")
        )
        ports = ports.join(candidate_distances, "node", "left").selectExpr(
            "node",
            "blocks",
            "least(distance, offer) AS distance",
            "offer < coalesce(distance, offer + 1) AS is_news",
        )

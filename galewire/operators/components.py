"""Connected components of graphs of any size and shape.

Each task first computes the components of its own partition. What remains is a graph of the links
between partitions, tiny if the input is spatially partitioned. That graph is shrunk by randomized contraction
(Bögeholz, Brand and Todor, ICDE 2020): each pass merges every node into its neighbourhood's first node
in a fresh random order, which removes a constant fraction of any graph on average, long chains
included. Passes continue until the remaining links fit in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, expr, size

from galewire.operators.sizing import (
    MeasuredFrame,
    checkpoint,
    measure,
    task_edge_limit,
)
from galewire.operators.skew import broadcast_or_salted_join


def _label_components(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
    nodes = endpoints.unique().sort()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    label = np.arange(len(nodes))
    while (label[src] != label[dst]).any():
        np.minimum.at(
            label,
            np.maximum(label[src], label[dst]),
            np.minimum(label[src], label[dst]),
        )
        while (label != label[label]).any():
            label = label[label]
    return pa.record_batch({"src": nodes, "dst": nodes.take(label)})


def _to_star_edges(edges: DataFrame, edge_limit: int) -> DataFrame:
    """Replace each chunk of edges with one edge from each node to the smallest node in its local component."""

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > edge_limit:
                yield _label_components(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _label_components(pa.Table.from_batches(buffer))

    node_type = edges.schema["src"].dataType.simpleString()
    return edges.mapInArrow(label_chunks, f"src {node_type}, dst {node_type}")


def _remap_nodes(df: DataFrame, column: str, mapping: MeasuredFrame) -> DataFrame:
    """Apply a ``_node`` to ``_merged`` mapping to ``column``, leaving unmatched values unchanged."""
    joined = broadcast_or_salted_join(
        df, mapping.viewed_as(mapping.frame.toDF(column, "_target")), column, "left"
    )
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")


def _connect_in_single_task(edges: DataFrame, edge_limit: int) -> DataFrame:
    """Compute the components of at most ``edge_limit`` edges as a single chunk."""
    return _to_star_edges(edges.repartition(1), edge_limit).toDF("_node", "_merged")


def _contract(edges: MeasuredFrame, edge_limit: int, seed: int) -> DataFrame:
    """Contract the graph recursively, mapping each ``_node`` to its component's representative, ``_merged``."""
    if edges.rows <= edge_limit:
        return _connect_in_single_task(edges.frame, edge_limit)
    incident_edges = edges.frame.selectExpr(
        "explode(array(src, dst)) AS _node", "src", "dst"
    )
    min_endpoint = f"least((xxhash64({seed}, src) AS rank, src AS node), (xxhash64({seed}, dst) AS rank, dst AS node))"
    mapping = measure(
        incident_edges.groupBy("_node").agg(
            expr(f"min({min_endpoint}).node AS _merged")
        )
    )
    remaining = _remap_nodes(
        _remap_nodes(edges.frame, "src", mapping), "dst", mapping
    ).filter("src != dst")
    remaining = remaining.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()
    return _remap_nodes(
        mapping.frame,
        "_merged",
        measure(_contract(measure(remaining), edge_limit, seed + 1)),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges (``src``, ``dst``) with its ``component``, the smallest connected node."""
    edge_limit = task_edge_limit(edges.sparkSession)
    # Sort so that a retried task splits its edges into the same chunks.
    sorted_edges = edges.select("src", "dst").sortWithinPartitions("src", "dst")
    # A node has one root in each chunk that contains it, so the number of chunks bounds this set.
    local_roots = (
        _to_star_edges(sorted_edges, edge_limit)
        .groupBy("src")
        .agg(collect_set("dst").alias("heads"))
    )
    nodes = measure(
        local_roots.selectExpr(
            "src AS node",
            "array_min(heads) AS component",
            "array_remove(heads, component) AS others",
        ),
        links=F.sum(size("others")),
    )
    if not nodes.figures["links"]:
        return nodes.frame.drop("others")
    links = nodes.frame.selectExpr("component AS src", "explode(others) AS dst")
    if nodes.figures["links"] <= edge_limit:
        mapping = _connect_in_single_task(links, edge_limit)
    else:
        mapping = checkpoint(_contract(measure(links.distinct()), edge_limit, seed=0))
        min_nodes = mapping.groupBy("_merged").agg(F.min("_node").alias("least"))
        mapping = broadcast_or_salted_join(mapping, min_nodes, "_merged").select(
            "_node", "least"
        )
    return _remap_nodes(nodes.frame.drop("others"), "component", measure(mapping))

"""Find the nodes disconnected from a root in each of many edge failure scenarios.

Testing every scenario on its own copy of the graph would cost O(scenarios * edges). Instead the
scenarios are split step by step into smaller groups, and each group contracts the edges that fail in
none of its scenarios (offline dynamic connectivity; Eppstein, J. Algorithms 1994). A group's graph is
then no larger than its own set of failures, so each step costs a small multiple of the total failure count.

Subgraphs that only meet at the root are independent. Each such *region* therefore numbers its own
scenarios, so the number of steps depends on the scenarios per region rather than on their total.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
)

from galewire.operators.components import connected_components
from galewire.operators.ranking import with_group_row_number
from galewire.operators.sizing import (
    MeasuredFrame,
    checkpoint,
    measure,
    repartition_if_small,
)
from galewire.operators.skew import broadcast_or_salted_join

# The root sorts before every other node, so it is always the label of its component.
ROOT = ""
_MAX_SUBGROUPS = 24


def _build_merge_mapping(intact_edges: DataFrame) -> MeasuredFrame:
    """Map each ``node`` to ``merged``, the smallest node connected to it in its ``group``, omitting self-mappings."""
    prefixed_edges = repartition_if_small(intact_edges, "group").selectExpr(
        "concat(group, ' ', src) AS src", "concat(group, ' ', dst) AS dst"
    )
    return measure(
        connected_components(prefixed_edges)
        .filter("node != component")
        .selectExpr(
            "bigint(substring_index(node, ' ', 1)) AS group",
            "substring(node, instr(node, ' ') + 1) AS node",
            "substring(component, instr(component, ' ') + 1) AS merged",
        )
    )


def _contract_edges(edges: DataFrame, mapping: MeasuredFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        joined = broadcast_or_salted_join(
            edges.withColumnRenamed(endpoint, "node"),
            mapping,
            ["group", "node"],
            "left",
        )
        edges = joined.withColumn(endpoint, coalesce("merged", "node")).drop(
            "node", "merged"
        )
    return checkpoint(edges.filter("src != dst"))


def _with_regions(edges: DataFrame) -> DataFrame:
    """Add the ``region`` of each edge: the smallest node reachable from it without passing through the root."""
    non_root_edges = edges.select(
        *(
            coalesce(nullif(endpoint, lit(ROOT)), greatest("src", "dst")).alias(
                endpoint
            )
            for endpoint in ("src", "dst")
        )
    )
    regions = connected_components(non_root_edges).withColumnRenamed(
        "component", "region"
    )
    return broadcast_or_salted_join(
        edges.withColumn("node", greatest("src", "dst")), regions, "node"
    ).drop("node")


def _build_failure_cases(failed_edges: DataFrame) -> MeasuredFrame:
    """Assign each (region, scenario) pair a ``case`` id, its ``number`` in the region and the region's ``last`` number."""
    pairs = checkpoint(failed_edges.select("region", "scenario").distinct())
    last_numbers = pairs.groupBy("region").agg(expr("count(*) - 1 AS last"))
    numbered = with_group_row_number(
        pairs, "region", ["scenario"], "number"
    ).withColumn("number", col("number") - 1)
    cases = broadcast_or_salted_join(numbered, last_numbers, "region").withColumn(
        "case", monotonically_increasing_id()
    )
    return measure(cases, most=expr("coalesce(max(last) + 1, 0)"))


def find_disconnected_nodes(edges: DataFrame, failures: DataFrame) -> DataFrame:
    """Return, for each ``scenario``, every ``node`` that has no path to :data:`ROOT`.

    ``edges`` has the string columns ``edge``, ``src`` and ``dst``, and must connect all nodes to the root.
    ``failures`` lists the ``edge`` names that fail in each ``scenario``.
    """
    failed_edge_ids = measure(failures.select("edge").distinct())
    all_edges = checkpoint(edges.withColumn("group", lit(0).cast("long")))
    mappings = [
        _build_merge_mapping(
            broadcast_or_salted_join(all_edges, failed_edge_ids, "edge", "anti")
        )
    ]
    at_risk_edges = _with_regions(
        _contract_edges(
            broadcast_or_salted_join(all_edges, failed_edge_ids, "edge", "semi"),
            mappings[0],
        )
    )
    # Every step shuffles the failures again, so replace edge and scenario names with numeric ids.
    at_risk_edges = at_risk_edges.withColumn("link", monotonically_increasing_id())
    failed_edges = checkpoint(
        broadcast_or_salted_join(
            failures.select("edge", "scenario"), at_risk_edges, "edge"
        ).drop("edge")
    )
    cases = _build_failure_cases(failed_edges)
    failed_edges = checkpoint(
        broadcast_or_salted_join(failed_edges, cases, ["region", "scenario"]).drop(
            "region", "scenario"
        )
    )

    num_steps = math.ceil(math.log(max(cases.figures["most"], 2), _MAX_SUBGROUPS))
    fanout = math.floor(cases.figures["most"] ** (1 / num_steps)) + 1
    # A case's group at each step is a longer prefix of its number.
    group_sizes = [fanout**exponent for exponent in range(num_steps, -1, -1)]
    group_exprs = [expr(f"number div {group_size}") for group_size in group_sizes]
    for group_size, group_expr in zip(group_sizes[1:], group_exprs[1:]):
        failures_by_edge = failed_edges.groupBy(
            "group", "link", "src", "dst", "last"
        ).agg(collect_set(group_expr).alias("breaking"))
        subgroups = f"sequence(group * {fanout}, least((group + 1) * {fanout} - 1, last div {group_size}))"
        mappings.append(
            _build_merge_mapping(
                failures_by_edge.selectExpr(
                    f"explode(array_except({subgroups}, breaking)) AS group",
                    "src",
                    "dst",
                )
            )
        )
        failed_edges = _contract_edges(
            failed_edges.withColumn("group", group_expr), mappings[-1]
        )

    # With one group per case, every remaining non-root node is disconnected, as are all nodes merged into it.
    endpoints = failed_edges.select(
        "case", "number", explode(array("src", "dst")).alias("merged")
    )
    disconnected = endpoints.filter(col("merged") != ROOT).distinct()
    for group_expr, mapping in zip(reversed(group_exprs), reversed(mappings)):
        representatives = measure(disconnected.withColumn("group", group_expr))
        members = broadcast_or_salted_join(
            mapping.frame.filter(col("merged") != ROOT),
            representatives,
            ["group", "merged"],
        )
        disconnected = representatives.frame.select("case", "number", "merged").union(
            members.select("case", "number", "node")
        )
    scenario_names = cases.viewed_as(cases.frame.select("case", "scenario"))
    return broadcast_or_salted_join(disconnected, scenario_names, "case").selectExpr(
        "scenario", "merged AS node"
    )

"""Weak link detection: find bridges, the matches whose removal would split a cluster.

A match in a block of three or more records lies on a cycle, so it cannot be a bridge. Records
connected through such blocks are first contracted into one weighted node, leaving only two-record
blocks as edges. This keeps the graph size linear in the record count, even with many duplicates.

For clusters too large for one task, each edge's hash is XORed into the ``marks`` of both its
endpoints. A node's ``size`` and ``marks`` together are its *load*. When loads are aggregated over
one side of a spanning tree edge, the hashes of internal edges cancel out, so the edge is a bridge
if only its own hash remains. The tree and the aggregates are computed by graph contraction, in a
number of iterations logarithmic in the cluster size, regardless of topology.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr, greatest, least, struct

from samefolk.functions.compare import matching_columns, pair_column_names
from samefolk.operators import kernels
from samefolk.operators.blocking import (
    assign_block_anchors,
    build_anchor_edges,
    add_blocking_keys,
)
from samefolk.operators.components import (
    connected_components,
    relabel,
    solve_per_component,
    split_by_component_size,
)
from samefolk.operators.pairs import fetch_pairs
from samefolk.runtime.frames import union_all
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join

_PAIR = ("left_id", "right_id")
_BRIDGES = (
    "left_id long, right_id long, cluster_id long, left_size long, right_size long"
)
_TREE = "left_id long, right_id long, size long, marks long"


def _build_node_edges(members: DataFrame) -> DataFrame:
    """Return the edges between contracted nodes ``a`` and ``b``, with sizes and ``component``."""
    nodes = connected_components(build_anchor_edges(members.filter("block_size > 2")))
    sizes = nodes.groupBy("component").count()
    pairs = build_anchor_edges(members.filter("block_size = 2")).distinct()
    edges = pairs.selectExpr(
        "anchor AS left_id", "id AS right_id", "anchor AS a", "id AS b"
    )
    for endpoint in "ab":
        edges = relabel(edges, endpoint, nodes)
        edges = lookup_join(
            edges, sizes.toDF(endpoint, f"{endpoint}_size"), [endpoint], "left"
        )
    edges = materialize(edges.filter("a != b").fillna(1))
    clusters = connected_components(edges.select("a", "b"))
    return lookup_join(edges, clusters.toDF("a", "component"), ["a"])


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, from ``node`` to ``other``."""
    return edges.selectExpr("*", "stack(2, a, b, b, a) AS (node, other)")


def _aggregate_loads(loads: DataFrame, *group_cols: str) -> DataFrame:
    return loads.groupBy(*group_cols).agg(
        F.sum("size").alias("size"), bit_xor("marks").alias("marks")
    )


def _leaves(edges: DataFrame, step: int) -> DataFrame:
    """Build a forest from each node's min-hash edge and return its leaves, at most one per edge."""
    edge_hash = f"xxhash64(left_id, right_id, {step})"
    min_hash_edge = expr(f"min(struct({edge_hash}, left_id, right_id, a, b)) AS edge")
    forest = (
        _to_directed_edges(edges)
        .groupBy("node")
        .agg(min_hash_edge)
        .select("edge.*")
        .distinct()
    )
    node_aggs = expr("count(*) AS degree"), expr(
        "min(struct(left_id, right_id, a, b)) AS edge"
    )
    leaves = (
        _to_directed_edges(forest)
        .groupBy("node")
        .agg(*node_aggs)
        .filter("degree = 1")
        .select("node", "edge.*")
    )
    return leaves.groupBy(*_PAIR, "a", "b").agg(F.max("node").alias("node"))


def _contract_leaves(
    edges: DataFrame, loads: DataFrame, leaves: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge each leaf into its neighbour and deduplicate parallel edges; a tree needs only one."""
    parents = leaves.selectExpr("node", "if(node = a, b, a)")
    remaining_edges = relabel(relabel(edges, "a", parents), "b", parents).filter(
        "a != b"
    )
    by_endpoints = remaining_edges.groupBy(least("a", "b"), greatest("a", "b"))
    edges = by_endpoints.agg(F.min(struct(*edges.columns)).alias("edge")).select(
        "edge.*"
    )
    return materialize(edges), materialize(
        _aggregate_loads(relabel(loads, "node", parents), "node")
    )


def _leaf_edges(
    edges: DataFrame, loads: DataFrame, leaves: DataFrame, later_tree_edges: DataFrame
) -> DataFrame:
    """Compute each leaf edge's load from the leaf's own load and incident ``later_tree_edges``."""
    incoming = _to_directed_edges(edges.join(later_tree_edges, list(_PAIR)))
    incoming = incoming.selectExpr("node", "if(node = b, size, -size) AS size", "marks")
    leaf_loads = leaves.join(
        _aggregate_loads(loads.unionByName(incoming), "node"), "node"
    )
    return leaf_loads.selectExpr(*_PAIR, "if(node = a, size, -size) AS size", "marks")


def _build_spanning_trees(edges: DataFrame, loads: DataFrame) -> DataFrame:
    """Return each component's spanning tree edges, with the total load on the ``a`` side of each.

    Sizes must sum to 0 within a component, so that one side's total is the negation of the other's.
    """
    steps, local_trees = [], []
    while edges is not None:
        steps.append((edges, loads, materialize(_leaves(edges, len(steps)))))
        edges, loads = _contract_leaves(*steps[-1])
        small, edges = split_by_component_size(edges)
        for endpoint in "ab":
            small = lookup_join(
                small,
                loads.toDF(endpoint, f"{endpoint}_size", f"{endpoint}_marks"),
                [endpoint],
            )
        edge_cols = [*_PAIR, "a", "b", "a_size", "b_size", "a_marks", "b_marks"]
        local_trees.append(
            solve_per_component(small, edge_cols, kernels.sum_over_tree, _TREE)
        )

    tree_parts = []
    for step, local_tree in zip(reversed(steps), reversed(local_trees)):
        tree_parts.append(materialize(local_tree))
        tree_parts.append(materialize(_leaf_edges(*step, union_all(tree_parts))))
    return union_all(tree_parts)


def _find_bridges_in_large_components(edges: DataFrame) -> DataFrame:
    edge_hash = "xxhash64(left_id, right_id)"
    nodes = (
        _to_directed_edges(edges)
        .groupBy("component", "node")
        .agg(
            expr("max(if(node = a, a_size, b_size)) AS size"),
            expr(f"bit_xor({edge_hash}) AS marks"),
        )
    )
    nodes = materialize(nodes)
    totals = nodes.groupBy("component").agg(F.sum("size").alias("total"))
    zero_sum_size = "size - if(node = component, total, 0) AS size"
    loads = lookup_join(nodes, totals, ["component"]).selectExpr(
        "node", zero_sum_size, "marks"
    )
    bridges = _build_spanning_trees(
        edges.select("component", *_PAIR, "a", "b"), materialize(loads)
    )
    bridges = bridges.filter(f"marks = {edge_hash}").join(edges, list(_PAIR))
    return lookup_join(bridges, totals, ["component"]).selectExpr(
        *_PAIR,
        "component AS cluster_id",
        "pmod(size, total) AS left_size",
        "pmod(-size, total) AS right_size",
    )


def find_bridges(edges: DataFrame) -> DataFrame:
    """Find bridges in edges with columns ``left_id, right_id, a, b, a_size, b_size, component``.

    The id pair identifies an edge between nodes ``a`` and ``b``, and ``component`` is the minimum
    node id in the component. Each bridge is returned with the total size on its ``a`` and ``b``
    sides.
    """
    small, large = split_by_component_size(edges)
    edge_cols = [*_PAIR, "a", "b", "a_size", "b_size"]
    bridges = solve_per_component(small, edge_cols, kernels.find_bridges, _BRIDGES)
    return (
        bridges
        if large is None
        else bridges.unionByName(_find_bridges_in_large_components(large))
    )


def find_weak_links(
    records: DataFrame,
    columns: Sequence[str],
    min_score: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the matches whose removal would split a cluster, with the sizes of the two parts."""
    members = assign_block_anchors(
        add_blocking_keys(records, columns, min_score), scope, with_size=True
    )
    bridges = find_bridges(_build_node_edges(materialize(members)))
    values = records.select("id", *columns)
    score = matching_columns(*pair_column_names(columns)).alias("matching_columns")
    return fetch_pairs(bridges, values, values).select(
        *_PAIR, score, *bridges.columns[2:]
    )

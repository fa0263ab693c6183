"""Iterative match-merge: clusters pool their members' values and rematch until convergence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, posexplode

from samefolk.functions.keys import masked_key
from samefolk.operators.blocking import (
    assign_block_anchors,
    build_anchor_edges,
    pass_masks_for_widths,
)
from samefolk.operators.clustering import assign_transitive_clusters
from samefolk.operators.components import connected_components, relabel
from samefolk.runtime.frames import cross_join_params, quoted
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import (
    top_n_per_group,
    lookup_join,
    shuffle_join,
    with_group_aggregates,
)

# Clusters with more value combinations than this are matched on individual values instead.
MAX_COMBINATIONS = 1_000

_VALUE = ("slot", "value")


def _build_combination_edges(
    pools: DataFrame, n_columns: int, min_shared: int
) -> DataFrame:
    """Build edges between clusters by blocking on every combination of their values in each pass."""
    value_cols = [f"v{slot}" for slot in range(n_columns)]
    value_lists = [
        expr(f"collect_list(if(slot = {i}, value, NULL)) AS v{i}")
        for i in range(n_columns)
    ]
    passes = enumerate(pass_masks_for_widths(n_columns, min_shared))
    keyed = cross_join_params(
        materialize(pools.groupBy("id").agg(*value_lists)),
        passes,
        "pass_id int, mask int",
    )
    for slot, name in enumerate(value_cols):
        masked_values = expr(f"if(mask & {1 << slot} = 0, array(NULL), {name})")
        keyed = keyed.withColumn(name, explode(masked_values))
    return build_anchor_edges(
        assign_block_anchors(
            keyed.withColumn("block_key", masked_key(value_cols, "mask"))
        )
    )


def _find_candidate_groups(
    pools: DataFrame, wide_ids: DataFrame, n_probe_columns: int
) -> DataFrame:
    """Pair each wide cluster with every ``other`` sharing a value in its most selective columns."""
    wide_pools = lookup_join(pools, wide_ids, ["id"], "left_semi")
    value_counts = pools.groupBy(*_VALUE).count()
    column_costs = (
        wide_pools.join(value_counts, list(_VALUE))
        .groupBy("id", "slot")
        .agg(F.sum("count").alias("load"))
    )
    probe_columns = top_n_per_group(
        column_costs, ["id"], ["load", "slot"], n_probe_columns, "place"
    )
    probes = lookup_join(wide_pools, probe_columns, ["id", "slot"], "left_semi")
    candidates = shuffle_join(pools.withColumnRenamed("id", "other"), probes, _VALUE)
    return candidates.filter("id != other").select("id", "other").distinct()


def _verify_candidates(
    candidates: DataFrame, pools: DataFrame, sizes: DataFrame, min_shared: int
) -> DataFrame:
    """Keep candidate pairs that share values in enough columns, probing from the smaller pool."""
    with_sizes = lookup_join(candidates, sizes.select("id", "n_values"), ["id"])
    with_sizes = lookup_join(
        with_sizes, sizes.selectExpr("id AS other", "n_values AS n_other"), ["other"]
    )
    ordered_pairs = with_sizes.selectExpr(
        "if(n_values < n_other, id, other) AS id",
        "if(n_values < n_other, other, id) AS larger",
    )
    smaller_values = shuffle_join(ordered_pairs, pools, ["id"])
    larger_values = pools.withColumnRenamed("id", "larger")
    return (
        shuffle_join(smaller_values, larger_values, ["larger", *_VALUE], "left_semi")
        .groupBy("id", "larger")
        .agg(expr("bit_count(bit_or(shiftleft(1, slot))) AS n_shared"))
        .filter(f"n_shared >= {min_shared}")
        .select("id", "larger")
    )


def _build_pool_edges(pools: DataFrame, n_columns: int, min_shared: int) -> DataFrame:
    """Build edges connecting clusters whose pools share values in ``min_shared`` or more columns."""
    n_combinations_sql = " * ".join(
        f"greatest(count_if(slot = {slot}), 1D)" for slot in range(n_columns)
    )
    sizes = pools.groupBy("id").agg(
        count("*").alias("n_values"), expr(f"{n_combinations_sql} AS product")
    )
    wide_ids = materialize(sizes.filter(f"product > {MAX_COMBINATIONS}").select("id"))
    if wide_ids.isEmpty():
        return _build_combination_edges(pools, n_columns, min_shared)
    narrow_pools = lookup_join(pools, wide_ids, ["id"], "left_anti")
    # A match differs in at most n_columns - min_shared columns, so probing one more must find it.
    candidates = _find_candidate_groups(pools, wide_ids, n_columns - min_shared + 1)
    wide_edges = _verify_candidates(candidates, pools, sizes, min_shared)
    return _build_combination_edges(narrow_pools, n_columns, min_shared).union(
        wide_edges
    )


def compute_merge_closure(
    records: DataFrame, columns: Sequence[str], min_shared: int
) -> DataFrame:
    """Add ``cluster_id``, the smallest id in each record's final cluster.

    The loop operates on each cluster's pooled values, restricted to those that occur in multiple
    clusters, since no others can produce a match. Records are relabelled once, at the end.
    """
    clustered = materialize(assign_transitive_clusters(records, columns, min_shared))
    changed_ids = clustered.filter("id != cluster_id").selectExpr("cluster_id AS id")
    exploded_values = posexplode(array(*map(quoted, columns))).alias(*_VALUE)
    cluster_values = clustered.select(
        expr("cluster_id AS id"), exploded_values
    ).dropna()
    cluster_values = with_group_aggregates(
        cluster_values, _VALUE, first=F.min("id"), last=F.max("id")
    )
    values = shared_values = materialize(
        cluster_values.filter("first < last").select("id", *_VALUE).distinct()
    )
    components = None
    while True:
        # Any new edge involves a cluster that just grew, so only those clusters' values matter.
        active_values = lookup_join(
            values, changed_ids.distinct(), ["id"], "left_semi"
        ).select(*_VALUE)
        pools = lookup_join(
            values, active_values.distinct(), _VALUE, "left_semi"
        ).distinct()
        edges = materialize(
            _build_pool_edges(materialize(pools), len(columns), min_shared)
        )
        if edges.isEmpty():
            return (
                clustered
                if components is None
                else relabel(clustered, "cluster_id", components)
            )
        components = connected_components(
            edges if components is None else edges.union(components)
        )
        values = relabel(shared_values, "id", components)
        changed_ids = relabel(edges.select("id"), "id", components)

"""Cluster matching records into entities. Ids must be 64-bit and unique across all origins."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from samefolk.functions.metrics import ratio
from samefolk.operators import kernels
from samefolk.operators.blocking import (
    assign_block_anchors,
    build_anchor_edges,
    add_blocking_keys,
)
from samefolk.operators.components import (
    label_components,
    solve_per_component,
    split_by_component_size,
    with_components,
)
from samefolk.runtime.frames import sum_metrics, quoted, union_all
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import split_by_hot_keys, lookup_join, with_group_aggregates

_BLOCK_KEYS = ("pass_id", "anchor")


def assign_transitive_clusters(
    records: DataFrame,
    columns: Sequence[str],
    min_score: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add ``cluster_id``, the minimum id in the record's connected component of the match graph."""
    members = assign_block_anchors(
        add_blocking_keys(records, columns, min_score), scope
    )
    return label_components(records, build_anchor_edges(members))


def with_cluster_size(
    clustered: DataFrame, cluster_col: str = "cluster_id"
) -> DataFrame:
    """Add ``cluster_size``, the number of rows with the same value of ``cluster_col``."""
    sizes = clustered.groupBy(cluster_col).agg(F.count("*").alias("cluster_size"))
    return lookup_join(clustered, sizes, [cluster_col]).select(
        *clustered.columns, "cluster_size"
    )


def _pick_centres_in_small_components(members: DataFrame) -> DataFrame:
    return solve_per_component(
        members, ["id", *_BLOCK_KEYS], kernels.pick_centres, "id long, centre_id long"
    )


def _pick_centres_in_large_components(members: DataFrame) -> DataFrame:
    """Iteratively select as centres the unassigned records with the minimum id in all their blocks."""
    unassigned, centres = members, []
    while unassigned is not None:
        with_min_id = with_group_aggregates(unassigned, _BLOCK_KEYS, head=F.min("id"))
        new_centres = (
            with_min_id.groupBy("id")
            .agg(expr("bool_and(id = head) AS leads"))
            .filter("leads")
        )
        centres.append(materialize(new_centres.select("id")))
        assigned = lookup_join(
            unassigned, unassigned.join(centres[-1], "id"), _BLOCK_KEYS, "left_semi"
        )
        small, unassigned = split_by_component_size(
            materialize(unassigned.join(assigned.select("id"), "id", "left_anti"))
        )
        centres.append(
            _pick_centres_in_small_components(small)
            .filter("id = centre_id")
            .select("id")
        )
    block_centres = members.join(union_all(centres), "id").selectExpr(
        *_BLOCK_KEYS, "id AS centre_id"
    )
    return (
        lookup_join(members, block_centres, _BLOCK_KEYS)
        .groupBy("id")
        .agg(F.min("centre_id").alias("centre_id"))
    )


def assign_centre_clusters(
    records: DataFrame,
    columns: Sequence[str],
    min_score: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Assign each ``id`` a ``centre_id`` that it matches directly, to avoid transitive chaining.

    In id order, a record becomes a centre unless it matches an earlier centre. The first record in
    a component is therefore always a centre, and all its direct matches are assigned to it. This
    resolves most records without a search.
    """
    members = assign_block_anchors(
        add_blocking_keys(records, columns, min_score), scope
    )
    matches_root = F.min("anchor").over(Window.partitionBy("id")) == col("component")
    members = materialize(
        with_components(members).withColumn("is_settled", matches_root)
    )
    assigned = (
        members.filter("is_settled")
        .selectExpr("id", "component AS centre_id")
        .distinct()
    )
    small, large = split_by_component_size(members.filter("NOT is_settled"))
    centres = assigned.unionByName(_pick_centres_in_small_components(small))
    if large is not None:
        centres = centres.unionByName(_pick_centres_in_large_components(large))
    return records.join(centres, "id", "left").selectExpr(
        "id", "coalesce(centre_id, id) AS centre_id"
    )


def compute_hop_distances(
    records: DataFrame,
    columns: Sequence[str],
    min_score: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the minimum ``hops`` from an ``is_source`` record to each reachable record.

    ``source_id`` is the smallest source id at that distance. Uses breadth-first search over blocks
    rather than pairs. The first iteration completes most searches, so it runs as a distributed
    step over all components, regardless of size.
    """
    members = assign_block_anchors(
        add_blocking_keys(records, columns, min_score), scope, keep=["is_source"]
    )
    members = with_components(members).withColumn(
        "source_id", expr("if(is_source, id, NULL)")
    )
    distances = [
        records.filter("is_source").selectExpr("id", "0 AS hops", "id AS source_id")
    ]
    bfs_cols = ["coalesce(source_id, 0)", "source_id IS NOT NULL", "id", *_BLOCK_KEYS]
    large = members
    for hops in count(1):
        # Members with a source_id form the frontier; the rest are unvisited.
        frontier_blocks = (
            large.dropna(subset="source_id")
            .groupBy(*_BLOCK_KEYS)
            .agg(F.min("source_id").alias("source_id"))
        )
        unvisited = large.filter("source_id IS NULL").drop("source_id")
        neighbours = lookup_join(unvisited, frontier_blocks, _BLOCK_KEYS).groupBy(
            "id", "component"
        )
        next_frontier = materialize(
            neighbours.agg(F.min("source_id").alias("source_id"))
        )
        distances.append(next_frontier.selectExpr("id", f"{hops} AS hops", "source_id"))
        members = materialize(
            unvisited.join(next_frontier.drop("component"), "id", "left")
        )
        is_active = expr("count(source_id) BETWEEN 1 AND count(*) - 1 AS is_open")
        active_components = (
            members.groupBy("component").agg(is_active).filter("is_open")
        )
        small, large = split_by_component_size(
            lookup_join(members, active_components, ["component"], "left_semi")
        )
        local_distances = solve_per_component(
            small,
            bfs_cols,
            kernels.walk_from_frontier,
            "id long, hops int, source_id long",
        )
        distances.append(local_distances.withColumn("hops", expr(f"hops + {hops}")))
        if large is None:
            return union_all(distances)


def build_master_records(
    clustered: DataFrame,
    attributes: Sequence[str],
    scope: Sequence[str] = (),
    recency: str | None = "updated_at",
) -> DataFrame:
    """Return one row per cluster with ``n_records`` and each attribute's most common value.

    Null and empty values are ignored. Ties are broken by the latest ``recency`` timestamp, if
    given, then by the smallest value. Records must have an ``id``. They are shuffled as whole
    rows, except in very large clusters, where they are unpivoted and shuffled per value.
    """
    cluster_keys = ["cluster_id", *scope]
    timestamped = clustered.withColumn(
        "_time", unix_micros(recency) if recency else lit(0)
    )
    sort_key = expr(
        "if(value != '', struct(-votes, latest IS NULL, -latest, value), NULL)"
    )
    attribute_name = col("attribute_name")

    def select_most_common_values(records: DataFrame) -> DataFrame:
        value_counts = (
            records.select(
                *cluster_keys,
                "_time",
                inline(array(*map(to_attribute_struct, attributes))),
            )
            .groupBy(*cluster_keys, "attribute_name", "value")
            .agg(F.count("*").alias("votes"), F.max("_time").alias("latest"))
        )
        return value_counts.groupBy(*cluster_keys).agg(
            expr(f"sum(votes) DIV {len(attributes)} AS n_records"),
            *[
                F.min(when(attribute_name == a, sort_key))["value"].alias(a)
                for a in attributes
            ],
        )

    def to_attribute_struct(attribute: str) -> Column:
        value = col(quoted(attribute)).alias("value")
        return struct(lit(attribute).alias("attribute_name"), value)

    regular, hot = split_by_hot_keys(cluster_keys, timestamped)
    return union_all(map(select_most_common_values, [*regular, *hot]))


def evaluate_clusters(clustered: DataFrame, label: str = "entity_ref") -> DataFrame:
    """Return one row with cluster count, max size, and B-cubed and pairwise precision and recall."""
    contingency_table = (
        clustered.groupBy("cluster_id", label)
        .count()
        .withColumn("n", expr(f"if({label} IS NULL, 0D, double(count))"))
    )
    sums = [
        expr("sum(count) AS size"),
        expr("sum(n) AS n"),
        expr("sum(n * n) AS overlap"),
    ]
    # Sum as decimal so the result doesn't depend on task completion order.
    mean_overlap = "sum(CAST(try_divide(overlap, n) AS decimal(28, 14)))"
    by_cluster = (
        contingency_table.groupBy("cluster_id")
        .agg(*sums)
        .selectExpr(
            "count(*) AS n_clusters",
            "max(size) AS max_size",
            "sum(n) AS n_labelled",
            f"{mean_overlap} AS purity",
            "sum(overlap - n) AS both_pairs",
            "sum(n * (n - 1)) AS cluster_pairs",
        )
    )
    by_entity = (
        contingency_table.filter("n > 0")
        .groupBy(label)
        .agg(*sums)
        .selectExpr(
            f"{mean_overlap} AS completeness", "sum(n * (n - 1)) AS entity_pairs"
        )
    )
    return sum_metrics([by_cluster, by_entity]).select(
        "n_clusters",
        "max_size",
        ratio("purity", "n_labelled").alias("bcubed_precision"),
        ratio("completeness", "n_labelled").alias("bcubed_recall"),
        ratio("both_pairs", "cluster_pairs").alias("pair_precision"),
        ratio("both_pairs", "entity_pairs").alias("pair_recall"),
    )

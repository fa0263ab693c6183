"""Constrained clustering from reviews: confirmed pairs are must-link, rejected pairs cannot-link.

A *link* is a confirmed pair, or two members of a block that are not a rejected pair. A *group* is a
connected component of the links. A group without a rejected pair is already a cluster. A
*contested* group is clustered bottom-up from single records: two linked clusters merge unless a
rejected pair spans them, using confirmed links first and then the rest, until no merge is possible.

Links are never enumerated. A confirmed pair is treated as a block of two, and each block is
connected with about one edge per member and rejected pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from samefolk.operators import kernels
from samefolk.operators.blocking import assign_block_anchors, add_blocking_keys
from samefolk.operators.components import (
    connected_components,
    relabel,
    solve_per_component,
    split_by_component_size,
)
from samefolk.runtime.frames import prefix_columns
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join

# Sentinel pass ids. Blocking passes start at 0, so sorting a group's rows gives processing order.
CONFIRMED, REJECTED = -1, -2
_BLOCK_KEYS = ("pass_id", "anchor")
_MEMBER_KEYS = (*_BLOCK_KEYS, "id")


def get_latest_verdicts(
    reviews: DataFrame, records: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the latest verdict per pair of existing same-scope records, ``left_id < right_id``."""
    reviews_by_pair = reviews.filter(
        "is_match IS NOT NULL AND left_id != right_id"
    ).groupBy(
        least("left_id", "right_id").alias("left_id"),
        greatest("left_id", "right_id").alias("right_id"),
    )
    latest_aggs = F.max("review_id").alias("review_id"), expr(
        "max_by(is_match, review_id) is_match"
    )
    record_scopes = records.select("id", *scope)
    verdicts = lookup_join(
        reviews_by_pair.agg(*latest_aggs),
        prefix_columns(record_scopes, "left_", scope),
        ["left_id"],
    )
    verdicts = lookup_join(
        verdicts,
        prefix_columns(record_scopes, "right_", scope),
        ["right_id", *scope],
        "semi",
    )
    return verdicts.select("review_id", "left_id", "right_id", "is_match")


def _symmetric_rejected_pairs(rows: DataFrame) -> DataFrame:
    """Return the rejected pairs in ``rows`` as ``id, other``, in both directions."""
    stack_expr = "stack(2, id, anchor, anchor, id) AS (id, other)"
    return rows.filter(f"pass_id = {REJECTED}").selectExpr(stack_expr)


def _build_spanning_links(rows: DataFrame) -> DataFrame:
    """Build a sparse set of ``pass_id, id, other`` links that preserves each block's connectivity.

    A block's hub is a member with the fewest rejections within the block. Every member is paired
    with the hub and with each of the hub's rejected partners, so the number of candidate links is
    at most the number of members plus twice the number of rejections.
    """
    members = rows.filter(f"pass_id != {REJECTED}").select(*_MEMBER_KEYS)
    rejected = _symmetric_rejected_pairs(rows)
    block_rejections = lookup_join(rejected, members, ["id"])
    block_rejections = lookup_join(
        block_rejections,
        members.toDF(*_BLOCK_KEYS, "other"),
        [*_BLOCK_KEYS, "other"],
        "left_semi",
    )
    block_rejections = materialize(block_rejections)
    rejection_counts = members.join(
        block_rejections.groupBy(*_MEMBER_KEYS).count(), list(_MEMBER_KEYS), "left"
    )
    hubs = rejection_counts.groupBy(*_BLOCK_KEYS).agg(
        expr("min(struct(coalesce(count, 0), id)).id AS id")
    )
    hub_rejections = hubs.join(block_rejections, list(_MEMBER_KEYS)).select(
        *_BLOCK_KEYS, "other"
    )
    candidates = lookup_join(members, hub_rejections.union(hubs), _BLOCK_KEYS).filter(
        "id != other"
    )
    return candidates.join(rejected, ["id", "other"], "left_anti").select(
        "pass_id", "id", "other"
    )


def _merge_step(rows: DataFrame, step: int) -> DataFrame:
    """Return ``id, target`` merges for clusters of large groups that are safe to apply together.

    Each cluster targets the highest-degree cluster among itself and its neighbours, and merges only
    if that cluster targets itself. If two clusters with the same target have a rejected pair
    between them, only the one with the smaller id may merge in this step.
    """
    groups = rows.select("id", "component").distinct()
    links = materialize(lookup_join(_build_spanning_links(rows), groups, ["id"]))
    pending_groups = links.filter(f"pass_id = {CONFIRMED}").selectExpr(
        "component", "true AS waits"
    )
    links = lookup_join(links, pending_groups.distinct(), ["component"], "left")
    links = links.filter(f"pass_id = {CONFIRMED} OR waits IS NULL")
    stack_expr = "stack(4, id, other, other, id, id, id, other, other) AS (id, other)"
    neighbours = materialize(links.selectExpr(stack_expr).distinct())
    with_degree = lookup_join(
        neighbours, neighbours.groupBy("other").count(), ["other"]
    )
    target_agg = expr(
        f"max(struct(count, xxhash64(other, {step}), other)).other AS target"
    )
    targets = materialize(with_degree.groupBy("id").agg(target_agg))
    roots = targets.filter("id = target").select("target")
    merges = lookup_join(targets.filter("id != target"), roots, ["target"], "left_semi")
    conflicts = lookup_join(
        _symmetric_rejected_pairs(rows).filter("other < id"), merges, ["id"]
    )
    conflicts = lookup_join(
        conflicts, merges.withColumnRenamed("id", "other"), ["other", "target"]
    )
    return materialize(merges.join(conflicts, "id", "left_anti").select("id", "target"))


def _split_contested_groups(rows: DataFrame) -> DataFrame:
    """Cluster contested groups into ``id, component``, labelled by an arbitrary cluster member."""
    step_labels = []
    solve = partial(kernels.merge_unless_rejected, rejected=REJECTED)
    for step in count():
        small, large = split_by_component_size(rows)
        labels = solve_per_component(
            small, _MEMBER_KEYS, solve, "id long, component long"
        )
        if large is None:
            break
        merges = _merge_step(large, step)
        merged_labels = relabel(
            large.selectExpr("id", "id AS component").distinct(), "component", merges
        )
        labels = labels.union(merged_labels)
        if merges.isEmpty():
            break
        step_labels.append(labels)
        large = relabel(large, "id", merges)
        rejected = relabel(large.filter(f"pass_id = {REJECTED}"), "anchor", merges)
        members = large.filter(f"pass_id != {REJECTED}").distinct()
        block_keys = ["component", *_BLOCK_KEYS]
        shared_blocks = members.groupBy(*block_keys).count().filter("count > 1")
        members = lookup_join(members, shared_blocks, block_keys, "left_semi")
        rows = materialize(members.unionByName(rejected.distinct()))
    return reduce(
        lambda later, earlier: relabel(earlier, "component", later),
        step_labels[::-1],
        labels,
    )


def build_reviewed_clusters(
    records: DataFrame,
    verdicts: DataFrame,
    columns: Sequence[str],
    min_score: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return ``id, group_id, contested, cluster_id`` for every record.

    ``verdicts`` is the output of ``get_latest_verdicts``. Groups and clusters are labelled by their
    smallest id. No cluster contains a rejected pair, each cluster is connected by its own links,
    and any two linked clusters have a rejected pair between them. Records connected by confirmed
    pairs alone stay in one cluster, unless they include a rejected pair.
    """
    verdict_rows = verdicts.selectExpr(
        f"""inline(if(is_match,
            array(struct({CONFIRMED} AS pass_id, review_id AS anchor, left_id AS id),
                  struct({CONFIRMED} AS pass_id, review_id AS anchor, right_id AS id)),
            array(struct({REJECTED} AS pass_id, left_id AS anchor, right_id AS id))))"""
    )
    members = assign_block_anchors(
        add_blocking_keys(records, columns, min_score), scope
    )
    rows = materialize(members.unionByName(verdict_rows))
    groups = materialize(
        connected_components(_build_spanning_links(rows).select("id", "other"))
    )

    grouped = lookup_join(rows, groups, ["id"])
    rejected = grouped.filter(f"pass_id = {REJECTED}")
    anchor_groups = groups.toDF("anchor", "component")
    rejected = materialize(
        lookup_join(rejected, anchor_groups, anchor_groups.columns, "left_semi")
    )
    contested = rejected.select("component").distinct()
    members = grouped.filter(f"pass_id != {REJECTED}")
    members = lookup_join(members, contested, ["component"], "left_semi")
    split_clusters = materialize(
        _split_contested_groups(materialize(members.unionByName(rejected)))
    )
    min_ids = split_clusters.groupBy("component").agg(F.min("id"))
    split_clusters = relabel(split_clusters, "component", min_ids).toDF(
        "id", "cluster_id"
    )
    return (
        records.join(groups, "id", "left")
        .join(split_clusters, "id", "left")
        .selectExpr(
            "id",
            "coalesce(component, id) AS group_id",
            "cluster_id IS NOT NULL AS contested",
            "coalesce(cluster_id, component, id) AS cluster_id",
        )
    )


def find_conflicting_confirmations(
    verdicts: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return confirmed pairs split across ``clusters``, which indicates conflicting verdicts."""
    pairs = verdicts.filter("is_match").drop("is_match")
    for side in ("left", "right"):
        cluster_lookup = clusters.select("id", "cluster_id").toDF(
            f"{side}_id", f"{side}_cluster"
        )
        pairs = lookup_join(pairs, cluster_lookup, [f"{side}_id"]).select(
            *pairs.columns, f"{side}_cluster"
        )
    return pairs.filter("left_cluster != right_cluster")

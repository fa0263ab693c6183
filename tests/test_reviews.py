"""Tests for review verdicts as cluster constraints and training labels. Verdicts are synthetic."""

import random
from itertools import combinations

import pytest

from samefolk import Store
from samefolk.operators import components, constraints
from samefolk.plans import clusters
from samefolk.sources.tables import CORE_ATTRIBUTES
from tests.support.tables import to_multiset, read_rows, write_tables


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_of = {node: {node} for node in nodes}
    for a, b in edges:
        if component_of[a] is not component_of[b]:
            component_of.update(
                dict.fromkeys(merged := component_of[a] | component_of[b], merged)
            )
    return {node: min(component) for node, component in component_of.items()}


def check_invariants(spark, data_dir, output_dir):
    rows = clusters.apply_review_verdicts(spark, data_dir, output_dir).collect()
    records = {row["record_id"]: row for row in read_rows(data_dir, "party_records")}
    verdicts = {
        tuple(sorted((review["left_id"], review["right_id"]))): review["is_match"]
        for review in sorted(
            read_rows(data_dir, "reviewed_pairs"), key=lambda r: r["review_id"]
        )
        if review["is_match"] is not None
    }
    predictions = {
        (a, b): sum(x[c] == y[c] and x[c] is not None for c in CORE_ATTRIBUTES) >= 3
        for (a, x), (b, y) in combinations(sorted(records.items()), 2)
        if x["linkage_id"] == y["linkage_id"]
    }
    must_link, cannot_link = (
        [p for p in predictions if verdicts.get(p) is v] for v in (True, False)
    )
    edges = [
        pair for pair, is_match in predictions.items() if verdicts.get(pair, is_match)
    ]

    component_of = connected_components(records, edges)
    cluster_of = {row.record_id: row.cluster_id for row in rows}
    conflicting_components = {
        component_of[a] for a, b in cannot_link if component_of[a] == component_of[b]
    }
    cluster_sizes = to_multiset(cluster_of.values())
    assert sorted(rows) == [
        (
            i,
            component_of[i],
            component_of[i] in conflicting_components,
            cluster_of[i],
            cluster_sizes[cluster_of[i]],
        )
        for i in sorted(records)
    ]
    cannot_link_clusters = {
        frozenset((cluster_of[a], cluster_of[b])) for a, b in cannot_link
    }
    assert all(len(cluster_pair) == 2 for cluster_pair in cannot_link_clusters)
    assert (
        connected_components(
            records, [(a, b) for a, b in edges if cluster_of[a] == cluster_of[b]]
        )
        == cluster_of
    )
    assert all(
        cluster_of[a] == cluster_of[b]
        or {cluster_of[a], cluster_of[b]} in cannot_link_clusters
        for a, b in edges
    )
    must_link_group_of = connected_components(records, must_link)
    inconsistent_groups = {
        must_link_group_of[a]
        for a, b in cannot_link
        if must_link_group_of[a] == must_link_group_of[b]
    }
    overruled_pairs = [(a, b) for a, b in must_link if cluster_of[a] != cluster_of[b]]
    assert all(must_link_group_of[a] in inconsistent_groups for a, _ in overruled_pairs)
    saved_pairs = (
        Store(spark, output_dir).read("overruled_pairs").select("left_id", "right_id")
    )
    assert to_multiset(saved_pairs) == to_multiset(overruled_pairs)
    return conflicting_components, overruled_pairs


def write_conflicting_review_tables(folder):
    rng = random.Random(0)
    people = [[f"{name}{n}" for name in "abcde"] for n in range(25)]
    records = [
        (
            i,
            1 + i % 7 // 6,
            1,
            *[v if rng.random() < 0.8 else None for v in people[i % 25]],
        )
        for i in range(-60, 60)
    ]
    id_offsets = [25, 25, 50, 50, 75, 1, 0]
    verdicts = [True, False, None]
    id_pairs = [
        (i, i + rng.choice(id_offsets)) for i in rng.choices(range(-60, 40), k=190)
    ]
    reviews = [
        (n, *rng.sample(pair, 2), rng.choice(verdicts))
        for n, pair in enumerate(id_pairs)
    ]
    # Add six duplicates whose block is split in two by rejections, and a contradictory review chain.
    records += [(i, 1, 1, *"vwxyz") for i in range(100, 106)] + [
        (i, 1, 1) for i in (200, 201, 202)
    ]
    reviews += [
        (1000 * a + b, a, b, False) for a in range(100, 103) for b in range(103, 106)
    ]
    reviews += [(500, 200, 201, True), (501, 201, 202, True), (502, 202, 200, False)]
    return write_tables(folder, party_records=records, reviewed_pairs=reviews)


@pytest.mark.parametrize("component_rows", [components.COMPONENT_ROWS, 30])
def test_clusters_satisfy_invariants(spark, tmp_path, monkeypatch, component_rows):
    monkeypatch.setattr(components, "COMPONENT_ROWS", component_rows)
    conflicting_components, overruled_pairs = check_invariants(
        spark, write_conflicting_review_tables(tmp_path), str(tmp_path / "out")
    )
    assert (
        len(conflicting_components) > 3
        and 100 not in conflicting_components
        and overruled_pairs
    )


def test_generated_reviews_yield_valid_deterministic_clusters(
    spark, small_dir, tmp_path
):
    check_invariants(spark, small_dir, str(tmp_path))
    rerun_df = clusters.apply_review_verdicts(spark, small_dir)
    assert to_multiset(rerun_df) == to_multiset(
        Store(spark, str(tmp_path)).read("clusters")
    )


def test_single_rejection_in_large_block_avoids_pair_explosion(spark):
    duplicates = spark.range(60_000).selectExpr(
        "id", *[f"'same' AS {c}" for c in CORE_ATTRIBUTES]
    )
    verdict = spark.sql(
        "SELECT 1L AS review_id, 0L AS left_id, 5L AS right_id, false AS is_match"
    )
    clusters_df = constraints.build_reviewed_clusters(
        duplicates, verdict, CORE_ATTRIBUTES, 3
    ).drop("id")
    assert sorted(clusters_df.groupBy(*clusters_df.columns).count().collect()) == [
        (0, True, 0, 59_999),
        (0, True, 5, 1),
    ]

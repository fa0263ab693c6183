"""Clustering and pairing equal brute force, on the routes for small and for large components."""

import random
from collections import Counter
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samefolk.operators import assignment, bridges, components, kernels
from samefolk.plans import clusters, clusters_sql
from tests.support import brute_force
from tests.support.tables import to_multiset, read_rows, sql_multiset, write_tables


@pytest.fixture(params=["small components", "large components"])
def route(request, monkeypatch):
    if request.param == "large components":
        monkeypatch.setattr(components, "COMPONENT_ROWS", 12)


def chain(ids):
    """Build a chain of records in which only adjacent records share three values."""
    values, records = ["a", "b", "c", "d", "e"], []
    for step, record_id in enumerate(ids):
        values[2 * step % 5] = values[(2 * step + 1) % 5] = f"v{step}"
        records.append((record_id, 1, 2 if step else 1, *values))
    return records


def test_connected_components_on_path_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 150)
    rng = random.Random(3)
    edges = (
        [(i, i + 1) for i in range(400)]
        + [(-7, 1000 + i) for i in range(300)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(300)
    ]
    rng.shuffle(edges)
    actual_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force.connected_components(edges).items()
    )


def test_centre_clusters(spark, awkward_dir, route):
    expected = brute_force.centre_clusters(read_rows(awkward_dir, "party_records"))
    assert to_multiset(clusters.centre_clusters(spark, awkward_dir)) == to_multiset(
        expected
    )


def test_weak_links(spark, awkward_dir, tmp_path, route):
    rows = [tuple(row.values()) for row in read_rows(awkward_dir, "party_records")]
    chain_rows = chain([*range(9006, 9000, -1), *range(9007, 9015)])
    cycle_values = ["KLMNO", "KLMno", "klMno", "klMNO", "klMNO", "klMNO", "KLxyO"]
    rows += chain_rows + [
        (9100 + i, 1, 1, *values) for i, values in enumerate(cycle_values)
    ]
    data_dir = write_tables(tmp_path, party_records=rows)
    expected = brute_force.find_bridges(read_rows(data_dir, "party_records"))
    assert (9100, 9106, 3, 9100, 6, 1) in expected
    assert to_multiset(clusters.cluster_weak_links(spark, data_dir)) == to_multiset(
        expected
    )


def test_finds_bridges_in_deep_graph_in_few_iterations(spark, monkeypatch):
    rng = random.Random(5)
    node_pairs = [(i, i + 1) for i in range(3000)] + [
        (1500, 4000 + i) for i in range(500)
    ]
    node_pairs += [(i + rng.randint(1, 9), i) for i in rng.sample(range(2990), 150)]
    sizes = {node: rng.randint(1, 4) for pair in node_pairs for node in pair}
    edges = [(n, -n, a, b, sizes[a], sizes[b]) for n, (a, b) in enumerate(node_pairs)]
    schema = "left_id long, right_id long, a long, b long, a_size long, b_size long"
    edges_df = spark.createDataFrame(edges, schema).selectExpr("*", "0L AS component")

    monkeypatch.setattr(components, "COMPONENT_ROWS", 250)
    with patch.object(bridges, "_leaves", wraps=bridges._leaves) as leaves_spy:
        assert to_multiset(bridges.find_bridges(edges_df)) == to_multiset(
            kernels.find_bridges(edges)
        )
    assert 2 <= leaves_spy.call_count <= 5


def test_chain_distances_in_large_components(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(components, "COMPONENT_ROWS", 12)
    expected = sql_multiset(awkward_dir, clusters_sql.LINK_CHAIN_DISTANCE)
    assert to_multiset(clusters.link_chain_distance(spark, awkward_dir)) == expected


def test_long_chain_is_fully_traversed(spark, tmp_path):
    ids = range(500, 0, -1)
    data_dir = write_tables(
        tmp_path, party_records=chain(ids), linkages=[(1, "chain", 1)]
    )
    assert to_multiset(clusters.link_chain_distance(spark, data_dir)) == to_multiset(
        (i, 500 - i, 500) for i in ids
    )
    assert to_multiset(clusters.entity_clusters(spark, data_dir)) == to_multiset(
        (i, 1, 500, 2) for i in ids
    )


def test_greedy_matching(spark, awkward_dir, route):
    expected = brute_force.greedy_pairs(read_rows(awkward_dir, "study_records"))
    assert to_multiset(
        clusters.one_to_one_assignment(spark, awkward_dir)
    ) == to_multiset(expected)


def assert_optimal(spark, data_dir):
    pair_scores = brute_force.allowed_pairs(read_rows(data_dir, "study_records"), 2)
    component_by_id = brute_force.connected_components(pair_scores)

    actual = clusters.optimal_assignment(spark, data_dir).collect()
    assert sorted(row.left_id for row in actual) == sorted(
        {left for left, _ in pair_scores}
    )
    matched_right_ids = [row.right_id for row in actual if row.right_id is not None]
    assert len(matched_right_ids) == len(set(matched_right_ids))
    for component in {component_by_id[row.left_id] for row in actual}:
        component_pairs = {
            pair: n
            for pair, n in pair_scores.items()
            if component_by_id[pair[0]] == component
        }
        rows = [row for row in actual if component_by_id[row.left_id] == component]
        total_score = sum(row.matching_columns or 0 for row in rows)
        assert total_score == brute_force.max_matching_score(component_pairs)
        for row in rows:
            assert row.matching_columns == (
                None if row.right_id is None else pair_scores[row.left_id, row.right_id]
            )
            assert (row.group_id, row.group_total) == (
                min(left for left, _ in component_pairs),
                total_score,
            )


def test_optimal_matching(spark, awkward_dir, tmp_path, route):
    # Matching the two identical records scores 5, but giving each a weaker match scores 6 in total.
    greedy_counterexample = [
        (9001, 1, None, *"abcde"),
        (9002, 2, None, *"abcde"),
        (9003, 2, None, *"abcxx"),
        (9004, 1, None, *"yycde"),
    ]
    rows = [tuple(row.values()) for row in read_rows(awkward_dir, "study_records")]
    assert_optimal(
        spark, write_tables(tmp_path, study_records=rows + greedy_counterexample)
    )


def test_hot_placeholder_block_is_matched_without_search(spark, tmp_path, monkeypatch):
    hot_rows = [
        (i, 1 + (i % 3 == 0), None, "?", "?", "?", f"s{i}", f"t{i}") for i in range(21)
    ]
    duplicate_rows = [(100 + i, 1, None, *hot_rows[i][3:]) for i in range(0, 12, 3)]
    monkeypatch.setattr(components, "COMPONENT_ROWS", 26)
    with patch.object(assignment, "_pair_by_prices", side_effect=AssertionError):
        assert_optimal(
            spark, write_tables(tmp_path, study_records=hot_rows + duplicate_rows)
        )


def test_component_without_forced_pairs_falls_back_to_search(
    spark, tmp_path, monkeypatch
):
    values = ["abcde", "abcxy", "abcxe", "abcdy"]
    rows = [
        (10 * side + i, side, None, *row)
        for i, row in enumerate(values)
        for side in (1, 2)
    ]
    monkeypatch.setattr(components, "COMPONENT_ROWS", 4)
    with patch.object(
        assignment, "_pair_by_prices", wraps=assignment._pair_by_prices
    ) as search_spy:
        assert_optimal(spark, write_tables(tmp_path, study_records=rows[1:-1]))
    assert search_spy.called


def test_greedy_matching_in_hot_block_with_many_overlapping_blocks(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    rows = [
        (
            i,
            rng.choice([1, 2]),
            None,
            *rng.choices("?" * 14 + "abcdefgh", k=3),
            *rng.choices("0123456789", k=2),
        )
        for i in range(400)
    ]
    data_dir = write_tables(tmp_path, study_records=rows)
    monkeypatch.setattr(components, "COMPONENT_ROWS", 60)
    expected = brute_force.greedy_pairs(read_rows(data_dir, "study_records"))
    assert to_multiset(clusters.one_to_one_assignment(spark, data_dir)) == to_multiset(
        expected
    )


BLOCKS = st.tuples(
    st.integers(1, 5),
    st.sets(st.integers(0, 6), min_size=1, max_size=3),
    st.sets(st.integers(10, 16), min_size=1, max_size=3),
)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(BLOCKS, min_size=1, max_size=12))
def test_matching_kernel_is_optimal(blocks):
    members, pair_scores = [], {}
    for block_id, (score, left_ids, right_ids) in enumerate(blocks):
        members += [
            (record in left_ids, record, score, block_id)
            for record in left_ids | right_ids
        ]
        pair_scores |= {
            (a, b): max(score, pair_scores.get((a, b), 0))
            for a in left_ids
            for b in right_ids
        }
    matches = [
        row[:3] for row in kernels.pair_optimally(sorted(members)) if row[1] is not None
    ]
    assert all(pair_scores[left, right] == score for left, right, score in matches)
    assert len({right for _, right, _ in matches}) == len(matches)
    assert sum(score for _, _, score in matches) == brute_force.max_matching_score(
        pair_scores
    )


def test_forced_pairs_preserve_optimal_score(spark):
    rng, members, cases = random.Random(8), [], []
    for base_id in range(0, 40_000, 100):
        pair_scores = {}
        for block_id in range(rng.randint(1, 5)):
            score = rng.randint(3, 5)
            left_ids, right_ids = (
                rng.sample(range(start, start + 8), rng.randint(1, 5))
                for start in (base_id, base_id + 10)
            )
            members += [
                (0, block_id, min(left_ids), i in left_ids, i, score)
                for i in left_ids + right_ids
            ]
            pair_scores |= {
                (a, b): max(score, pair_scores.get((a, b), 0))
                for a in left_ids
                for b in right_ids
            }
        cases.append(pair_scores)
    schema = "right_origin int, pass_mask int, anchor long, is_left boolean, id long, score int"
    forced_rows = assignment._find_forced_pairs(
        spark.createDataFrame(members, schema)
    ).collect()
    id_counts = Counter(
        i for row in forced_rows for i in (row.left_id, row.right_id) if i is not None
    )
    assert set(id_counts.values()) == {1} and len(id_counts) > 1000

    forced_scores = {
        (row.left_id, row.right_id): row.matching_columns for row in forced_rows
    }
    for pair_scores in cases:
        remaining = {
            pair: n
            for pair, n in pair_scores.items()
            if not any(map(id_counts.get, pair))
        }
        total = sum(
            forced_scores.get(pair, 0) for pair in pair_scores
        ) + brute_force.max_matching_score(remaining)
        assert total == brute_force.max_matching_score(pair_scores)


@pytest.mark.parametrize("wide_groups", [False, True])
def test_merge_closure(spark, awkward_dir, tmp_path, request, wide_groups):
    if wide_groups:
        request.getfixturevalue("small_is_hot")
    # The last two records match no individual record, only the merged values of the others.
    merge_rows = [
        (9000 + i, 1, None, *values)
        for i, values in enumerate(["abcde", "Abcde", "aBcde", "ABcdX", "ABYdX"])
    ]
    rows = [tuple(row.values()) for row in read_rows(awkward_dir, "study_records")]
    data_dir = write_tables(tmp_path, study_records=rows + merge_rows)
    expected = brute_force.merge_closure(read_rows(data_dir, "study_records"))
    assert (9004, 9000, 5) in expected
    assert to_multiset(clusters.match_merge_closure(spark, data_dir)) == to_multiset(
        expected
    )

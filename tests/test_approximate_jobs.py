"""Tests that estimates and hash-based searches stay within their documented error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from samefolk import Store
from samefolk.operators import estimates as sketches
from samefolk.plans import estimates, fuzzy
from samefolk.sources.tables import CORE_ATTRIBUTES, IDENTITY_ATTRIBUTES
from tests.support.brute_force import grams
from tests.support.tables import to_multiset, read_rows


@pytest.fixture(params=["awkward_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def extract_keys(records, columns):
    return [
        key
        for record in records
        if None not in (key := tuple(record[c] for c in columns))
    ]


def test_distinct_keys(spark, data_dir):
    records = read_rows(data_dir, "party_records")
    blocking_passes = list(combinations(CORE_ATTRIBUTES, 3))
    rows = estimates.approx_distinct_keys(spark, data_dir).collect()
    assert len(rows) == len(blocking_passes) * len(
        {record["linkage_id"] for record in records}
    )
    for row in rows:
        keys = extract_keys(
            [r for r in records if r["linkage_id"] == row.linkage_id],
            blocking_passes[row.pass_id],
        )
        assert row.n_keyed == len(keys)
        assert row.est_keys == pytest.approx(
            len(set(keys)), rel=0.05, abs=2 if keys else 0
        )


def test_party_overlap(spark, data_dir):
    identities = defaultdict(set)
    for linkage_id, party_id, *identity in extract_keys(
        read_rows(data_dir, "party_records"),
        ("linkage_id", "party_id", *IDENTITY_ATTRIBUTES),
    ):
        identities[linkage_id, party_id].add(tuple(identity))
    expected = [
        (
            *a,
            b[1],
            len(identities[a] | identities[b]),
            len(identities[a] & identities[b]),
        )
        for a, b in combinations(sorted(identities), 2)
        if a[0] == b[0]
    ]
    assert to_multiset(estimates.approx_party_overlap(spark, data_dir)) == to_multiset(
        expected
    )


def test_sketch_size_and_error_stay_bounded_beyond_capacity(spark):
    party_dfs = [
        spark.range(start, start + 300_000).selectExpr(
            "1 AS scope", f"{start} AS origin", "id AS name"
        )
        for start in (0, 200_000)
    ]
    records_df = party_dfs[0].union(party_dfs[1])
    sketches_df = sketches.build_identity_sketches(records_df, ["name"], ["scope"])
    overlap = sketches.estimate_sketch_overlaps(sketches_df, ["scope"]).first()
    assert sketches_df.select(F.max(length("sketch"))).first()[0] < 300_000
    assert (overlap.est_union, overlap.est_shared) == pytest.approx(
        (500_000, 100_000), abs=25_000
    )
    assert sketches.estimate_distinct_keys(
        records_df, ["name"], 1
    ).first().est_keys == pytest.approx(500_000, rel=0.05)


def test_candidate_pairs(spark, data_dir):
    records = read_rows(data_dir, "study_records")
    estimates_by_rule = dict(
        estimates.estimate_candidate_pairs(spark, data_dir).collect()
    )
    assert len(estimates_by_rule) == 15
    for rule, estimate in estimates_by_rule.items():
        left_counts = Counter(
            extract_keys([r for r in records if r["dataset"] == 1], rule.split("+"))
        )
        exact_count = sum(
            left_counts[key]
            for key in extract_keys(
                [r for r in records if r["dataset"] != 1], rule.split("+")
            )
        )
        assert abs(estimate - exact_count) <= 0.1 * exact_count + 0.02 * len(records)


def test_falls_back_to_exact_count_when_sketch_is_unreliable(spark):
    left_df, right_df = (
        spark.range(400_000).selectExpr(f"concat('{side}', id DIV 400) AS town")
        for side in "LR"
    )
    assert (
        sketches.estimate_blocking_costs(left_df, right_df, ["town"], [1])
        .first()
        .est_pairs
        == 0
    )


def pairwise_similarities(
    records, columns, ngram_size, is_right_dataset, similarity_fn
):
    token_sets = [
        (r, tokens)
        for r in records
        if (tokens := grams([r[c] for c in columns], ngram_size))
    ]
    return {
        (a["record_id"], b["record_id"]): similarity_fn(x, y)
        for a, x in token_sets
        if a["dataset"] == 1
        for b, y in token_sets
        if is_right_dataset(b["dataset"])
    }


def test_fuzzy_join(spark, data_dir):
    records = read_rows(data_dir, "study_records")
    exact_scores = pairwise_similarities(
        records,
        CORE_ATTRIBUTES,
        3,
        lambda n: n != 1,
        lambda x, y: len(x & y) / len(x | y),
    )
    expected = to_multiset(
        (*pair, score) for pair, score in exact_scores.items() if score >= 0.7
    )
    actual = to_multiset(fuzzy.approx_fuzzy_join(spark, data_dir))
    false_negatives = expected - actual
    assert not actual - expected
    assert len(false_negatives) <= 0.05 * len(expected)
    assert all(score < 1 for _, _, score in false_negatives)


@pytest.mark.parametrize("job", [fuzzy.approx_fuzzy_join, fuzzy.private_fuzzy_linkage])
def test_rare_token_fallback_for_hot_bands_returns_same_pairs(
    spark, awkward_dir, request, job
):
    expected = to_multiset(job(spark, awkward_dir))
    request.getfixturevalue("small_is_hot")
    assert to_multiset(job(spark, awkward_dir)) == expected != {}


def test_private_linkage(spark, data_dir, tmp_path):
    records = [
        r
        for r in read_rows(data_dir, "study_records")
        if extract_keys([r], IDENTITY_ATTRIBUTES)
    ]
    exact_scores = pairwise_similarities(
        records,
        IDENTITY_ATTRIBUTES,
        2,
        lambda n: n == 2,
        lambda x, y: 2 * len(x & y) / (len(x) + len(y)),
    )
    # The salt is a dummy test value.
    rows = fuzzy.private_fuzzy_linkage(
        spark, data_dir, str(tmp_path), salt="pepper"
    ).collect()
    actual = {(row.left_id, row.right_id): row.est_similarity for row in rows}
    expected_pairs = {pair for pair, score in exact_scores.items() if score >= 0.9}
    assert len(actual) == len(rows)
    assert len(expected_pairs - set(actual)) <= 0.05 * len(expected_pairs)
    assert all(
        0.85 <= score <= 1 and abs(score - exact_scores[pair]) <= 0.1
        for pair, score in actual.items()
    )
    assert all(actual[pair] == 1 for pair in expected_pairs if exact_scores[pair] == 1)
    assert (
        "string"
        not in Store(spark, str(tmp_path)).read("encodings").schema.simpleString()
    )

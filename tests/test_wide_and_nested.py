"""Tests for matching wide tables and exporting blocks of any size."""

import random
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samefolk import Store
from samefolk.operators import blocking, buckets, pairs, partners
from samefolk.plans import upload_index
from samefolk.sources import saved
from samefolk.sources.tables import CORE_ATTRIBUTES, LINKAGE_KEY, read_study_sides
from tests.support.metrics import measured
from tests.support.tables import to_multiset
from tests.test_scale import get_executed_plan


@settings(deadline=None)
@given(st.lists(st.integers(1, 10), min_size=3, max_size=3).map(sorted))
def test_blocking_passes_cover_every_min_score_column_subset(sizes):
    width, min_score, n_columns = sizes
    passes = blocking.covering_passes(range(n_columns), min_score, width)
    for subset in combinations(range(n_columns), min_score):
        agreement_mask = sum(1 << i for i in subset)
        assert any(mask & agreement_mask == mask for mask in passes)


@pytest.mark.parametrize("n_columns, min_score", [(20, 12), (40, 25), (12, 2)])
def test_wide_table_results_match_brute_force(
    spark, small_is_hot, n_columns, min_score
):
    rng = random.Random(n_columns)
    columns = [f"part {i}" for i in range(n_columns)]

    def make_person(template=()):
        values = [
            rng.choice([None, *map(str, range(2 + i * i))]) for i in range(n_columns)
        ]
        return [
            old if rng.random() < 0.8 else new
            for old, new in zip(template or values, values)
        ]

    def score_pair(a, b):
        return sum(x == y and x is not None for x, y in zip(a[2:], b[2:]))

    templates = [make_person() for _ in range(12)]
    left_rows = [(1, i, *make_person(rng.choice(templates))) for i in range(50)]
    left_rows += [(1, -row[1], *row[2:]) for row in left_rows[1:9]]
    right_rows = [
        (origin, i, *make_person(rng.choice(templates)))
        for origin in (2, 3)
        for i in range(30)
    ]
    schema = "origin long, id long, " + ", ".join(
        f"`{name}` string" for name in columns
    )
    left = spark.createDataFrame(left_rows, schema)
    right = spark.createDataFrame(right_rows, schema)

    scored_pairs = [
        (b[0], b[1], score_pair(a, b), a[1]) for a, b in product(left_rows, right_rows)
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= min_score]
    output_columns = "right_origin", "right_id", "matching_columns", "left_id"
    assert {min_score - 1, min_score} <= {pair[2] for pair in scored_pairs}
    joined = pairs.similarity_join(left, right, columns, min_score)
    assert to_multiset(joined.select(*output_columns)) == to_multiset(expected)

    best_pairs = {
        pair[:2]: pair
        for pair in sorted(expected, key=lambda pair: (pair[2], -pair[3]))
    }
    tie_counts = to_multiset(pair[:3] for pair in expected)
    actual = buckets.assign_best(left, right, columns, min_score).select(
        *output_columns, "n_tied"
    )
    assert to_multiset(actual) == to_multiset(
        (*pair, tie_counts[pair[:3]]) for pair in best_pairs.values()
    )


def test_covering_passes_halve_best_match_shuffle_bytes(spark, medium_dir, monkeypatch):
    def measure_assignment():
        with measured(spark) as metrics:
            rows = to_multiset(
                buckets.assign_best(
                    *read_study_sides(spark, medium_dir), CORE_ATTRIBUTES, 3
                )
            )
        return rows, metrics["shuffleWriteBytes"]

    optimized_rows, optimized_bytes = measure_assignment()
    monkeypatch.setattr(partners, "covering_passes", lambda *args: [])
    baseline_rows, baseline_bytes = measure_assignment()
    assert optimized_rows == baseline_rows and optimized_bytes < baseline_bytes / 2


def test_chunks_flatten_to_index_and_missing_chunks_are_detected(
    spark, awkward_dir, tmp_path
):
    chunks = upload_index.export_block_chunks(
        spark, awkward_dir, str(tmp_path), max_members=2
    )
    store = Store(spark, str(tmp_path))
    index = saved.read_index(store)
    records = saved.read_records(store)
    assert to_multiset(
        blocking.explode_members(chunks).select(*index.columns)
    ) == to_multiset(index)
    exploded_df = upload_index.explode_members(spark, awkward_dir, str(tmp_path))
    assert to_multiset(
        upload_index.trace_member_lineage(chunks, records)
    ) == to_multiset(exploded_df)
    assert "collect_list" not in get_executed_plan(exploded_df)

    assert blocking.find_incomplete_blocks(chunks, LINKAGE_KEY).isEmpty()
    incomplete_df = blocking.find_incomplete_blocks(
        chunks.filter("chunk_no != 1"), LINKAGE_KEY
    )
    assert incomplete_df.count() == chunks.filter("chunk_no = 1").count() > 0


def test_block_with_ten_million_members_is_fully_exported(spark, tmp_path):
    size = 10_000_000
    block_exprs = (
        "0 AS pass_id",
        "'' AS block_key",
        f"{size}L AS block_size",
        "array(0L, 1L) AS origins",
    )
    index = spark.range(size).selectExpr(*block_exprs, "id % 2 AS origin", "id")
    chunks = Store(spark, str(tmp_path)).save("chunks", blocking.chunk_blocks(index))
    ids_in_order = "records.id = sequence(chunk_no * 1000, chunk_no * 1000 + 999)"
    assert chunks.filter(ids_in_order).select("chunk_no").distinct().count() == 10_000
    assert blocking.explode_members(chunks).count() == size
    assert len(chunks.inputFiles()) > 1

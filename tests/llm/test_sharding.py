import math
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from samefolk.llm import queries, sharding
from samefolk.llm.bin_packing import AvlTree, best_fit, even_fit
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support.tables import read_rows

descending_sizes = st.lists(st.integers(1, 30), min_size=1).map(
    lambda sizes: sorted(sizes)[::-1]
)


def compute_loads(assignments):
    loads = Counter()
    for shard, size in assignments:
        loads[shard] += size
    return loads


def assert_contiguous_slots(manifest):
    slots_by_shard = defaultdict(list)
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(len(slots_by_shard)))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_avl_tree_stays_balanced():
    tree = AvlTree()
    for n in range(4000):
        tree.add((n,))
    assert tree.height <= 1.45 * math.log2(4000)
    assert [tree.pop_ceiling((50,)) for _ in range(3951)] == [
        *zip(range(50, 4000)),
        None,
    ]
    assert tree.height <= 1.45 * math.log2(52)


@given(descending_sizes)
def test_best_fit_matches_linear_scan(sizes):
    free_space, expected = [], []
    for size in sizes:
        candidates = [
            (free, bin_id) for bin_id, free in enumerate(free_space) if free >= size
        ]
        free, bin_id = min(candidates, default=(25, len(free_space)))
        free_space[bin_id : bin_id + 1] = [free - size]
        expected.append(bin_id)
    assert best_fit(sizes, 25) == expected


@given(descending_sizes, st.integers(1, 9))
def test_even_fit_loads_differ_by_at_most_largest_item(sizes, n_bins):
    loads = compute_loads(zip(even_fit(sizes, n_bins), sizes))
    assert set(loads) == set(range(min(n_bins, len(sizes))))
    assert (
        max(loads.values()) - min(loads[bin_id] for bin_id in range(n_bins)) <= sizes[0]
    )


def test_job_balances_bytes_and_colocates_duplicates(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(medium_dir, "documents")
    }
    manifest = queries.shard_manifest(spark, medium_dir).collect()
    expected = [
        (i, len(text) + 1, zlib.crc32(text), "bytes")
        for i, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in manifest) == expected
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(
        set(texts.values())
    )
    assert_contiguous_slots(manifest)
    loads = compute_loads((row.shard, row.size) for row in manifest)
    assert len(loads) == 8 and max(loads.values()) < 1.01 * min(loads.values())


@pytest.fixture
def skewed(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LANE_ITEMS", 400)
    rows = [
        (i, generate_text(i, 5 + i % 40) if i % 3 else generate_text(0, 30))
        for i in range(1200)
    ]
    rows += [(2000, None), (2001, ""), (None, "no id"), (1, rows[1][1])]
    return with_conflicting_columns(table(spark, rows, "documents"))


def test_isolates_skewed_group_and_balances_remaining_shards(skewed, tmp_path):
    manifest = sharding.shard_documents(skewed, n_shards=6)
    rows = manifest.collect()
    assert_contiguous_slots(rows)
    *other_loads, max_load = sorted(
        compute_loads((row.shard, row.size) for row in rows).values()
    )
    assert max_load == 400 * (len(generate_text(0, 30)) + 1)
    assert len(other_loads) == 5 and other_loads[-1] < 1.03 * other_loads[0]
    assert set(
        sharding.shard_documents(skewed.repartition(5), n_shards=6).collect()
    ) == set(rows)

    sharding.write_shards(skewed, manifest, str(tmp_path / "shards"))
    stored = skewed.sparkSession.read.parquet(str(tmp_path / "shards"))
    assert Counter(stored.select("document.*").collect()) == Counter(skewed.collect())
    assignments = {(row.doc_id, row.shard, row.slot) for row in rows}
    assert (
        set(stored.select("document.doc_id", "shard", "slot").collect()) == assignments
    )


def test_fixed_capacity_uses_near_minimal_shard_count(skewed):
    rows = sharding.shard_documents(skewed, capacity=5000, group_by="doc_id").collect()
    assert len(rows) == 1204
    assert_contiguous_slots(rows)
    loads = compute_loads((row.shard, row.size) for row in rows)
    assert max(loads.values()) <= 5000
    assert len(loads) <= sum(loads.values()) / 5000 + 4


def test_oversized_document_gets_dedicated_shard(spark):
    docs = table(spark, [(0, "é" * 2_000_000), (1, "a"), (2, "b")], "documents")
    rows = (
        sharding.shard_documents(docs, capacity=1000)
        .select("doc_id", "size", "shard")
        .collect()
    )
    assert sorted(rows) == [(0, 4_000_001, 0), (1, 2, 1), (2, 2, 1)]

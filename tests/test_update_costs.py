"""Update and request I/O scales with the affected data, not store size. Records are synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from samefolk import Store
from samefolk.operators import retrieval
from samefolk.plans import upload_index
from samefolk.runtime import skew
from samefolk.sources import saved, sorted_files, updates
from samefolk.sources.keyed_tables import KeyedTable
from samefolk.sources.saved_index import IndexLayout, SavedIndex
from samefolk.sources.store import partition_filter
from samefolk.sources.tables import CORE_ATTRIBUTES, read_table, record_changes
from tests.support.awkward import START
from tests.support.metrics import measured
from tests.support.tables import to_multiset, write_tables
from tests.test_saved_jobs import index_matches_rebuild
from tests.test_scale import get_executed_plan


@pytest.fixture(autouse=True)
def small_tables_are_sought(monkeypatch):
    monkeypatch.setattr(sorted_files, "SEEK_START_BYTES", 0)


def make_person_records(spark, n_records, n_parties=4):
    """Generate two records per person, assigning each to a party by hashing its ID."""
    exprs = [f"string(hash(id DIV 2, '{name}')) AS {name}" for name in CORE_ATTRIBUTES]
    origin_expr = f"bigint(pmod(hash(id), {n_parties})) AS origin"
    return spark.range(n_records).selectExpr(
        "id", "1L AS linkage_id", origin_expr, *exprs
    )


def as_changes(records, deleted=False):
    return records.selectExpr(
        "*", "id AS change_id", f"{deleted} AS deleted", "id AS changed_at"
    )


def build_store(spark, folder, records, layout=IndexLayout(CORE_ATTRIBUTES)):
    store = Store(spark, str(folder))
    records = records.withColumn("last_change_id", lit(None).cast("long"))
    SavedIndex.build_with_snapshots(store, records, layout)
    return store


def test_batch_io_is_similar_in_10x_larger_store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sorted_files, "SEEK_BYTES", 256)
    run_metrics = []
    for n_records in (10_000, 100_000):
        store = build_store(
            spark, tmp_path / str(n_records), make_person_records(spark, n_records)
        )
        updates.ensure_record_lookup(store)
        updated_df = make_person_records(spark, 30).withColumn("town", lit("Elsewhere"))
        with measured(spark) as metrics:
            updates.apply_changes(store, as_changes(updated_df))
        run_metrics.append(metrics)
        assert store.read(updates.BLOCK_CHANGES).count() == 15 * 12
    small_metrics, large_metrics = run_metrics
    assert large_metrics["inputRecords"] < 1.6 * small_metrics["inputRecords"]
    assert large_metrics["outputRecords"] == small_metrics["outputRecords"]


def test_change_in_large_block_patches_only_changed_record(spark, tmp_path):
    constant_columns = {name: lit("same") for name in CORE_ATTRIBUTES}
    store = build_store(
        spark,
        tmp_path,
        make_person_records(spark, 20_000).withColumns(constant_columns),
    )
    updates.apply_changes(
        store, as_changes(make_person_records(spark, 1), deleted=True)
    )
    assert store.read(saved.INDEX_PATCHES).count() == 10
    assert to_multiset(
        saved.read_index(store).groupBy("block_size").count()
    ) == to_multiset([(19_999, 199_990)])


@pytest.mark.parametrize("fold_bytes", [1, 2**40])
def test_incremental_batches_match_full_rebuild(
    spark, tmp_path, monkeypatch, fold_bytes
):
    monkeypatch.setattr("samefolk.sources.store.MERGE_FACTOR", 2)
    monkeypatch.setattr(updates, "FOLD_BYTES", fold_bytes)
    monkeypatch.setattr(sorted_files, "BUCKET_ROWS", 60)
    monkeypatch.setattr(sorted_files, "SEEK_BYTES", 1)
    rng, store = random.Random(0), build_store(
        spark, tmp_path / "out", make_person_records(spark, 4)
    )
    expected = {row.id: tuple(row) for row in saved.read_records(store).collect()}
    for step in range(4):
        batch = []
        for record_id in rng.sample(range(30), 20):
            party_key = rng.randint(1, 2), rng.randint(1, 3)
            values = rng.choices(["a", "b", None], [4, 4, 1], k=5)
            deleted = rng.random() < 0.2
            change_id = 100 * step + record_id
            changed_at = START + timedelta(days=step)
            batch.append(
                (
                    change_id,
                    record_id,
                    *party_key,
                    deleted,
                    *values,
                    *[None] * 3,
                    changed_at,
                    changed_at,
                )
            )
            expected[record_id] = (
                None if deleted else (record_id, *party_key, *values, change_id)
            )
        changes = record_changes(
            spark, write_tables(tmp_path / str(step), record_changes=batch)
        )
        updates.apply_changes(store := Store(spark, store.root), changes)
        assert to_multiset(saved.read_records(store)) == to_multiset(
            filter(None, expected.values())
        )
        assert index_matches_rebuild(store)
    is_rebucketed = max(bucket for (*_, bucket), _ in store.locations(saved.INDEX)) > 1
    assert is_rebucketed == (fold_bytes == 1)


def test_lookup_prunes_pages_and_skips_later_writes_with_bloom_filters(spark, tmp_path):
    table = KeyedTable(Store(spark, str(tmp_path)), "values", ["id"])
    for start, end in [(0, 200_000), (200_000, 220_000), (220_000, 240_000)]:
        table.upsert(spark.range(start, end).selectExpr("id", "-id AS value"))
    with measured(spark) as metrics:
        assert sorted(table.read(spark.range(3)).collect()) == [
            (0, 0),
            (1, -1),
            (2, -2),
        ]
    assert metrics["inputRecords"] < 4 * sorted_files.PAGE_ROWS


def test_request_skips_blocks_of_other_parties(spark, tmp_path, monkeypatch):
    layout = IndexLayout(CORE_ATTRIBUTES, by_parties=True)
    store = build_store(
        spark, tmp_path, make_person_records(spark, 20_000, n_parties=8), layout
    )
    with measured(spark) as full_scan_metrics:
        expected = to_multiset(retrieval.filter_blocks(saved.read_index(store), 2, {5}))
    index = saved.read_for_request(store, 1, 2, {5})
    with measured(spark) as pruned_scan_metrics:
        assert to_multiset(retrieval.filter_blocks(index, 2, {5})) == expected != {}
    assert "GreaterThanOrEqual(party_set,36)" in get_executed_plan(index)
    assert pruned_scan_metrics["inputRecords"] < full_scan_metrics["inputRecords"] / 10

    monkeypatch.setattr(retrieval, "MAX_PARTY_SETS", 3)
    index = saved.read_for_request(store, 1, 2, {5})
    assert to_multiset(retrieval.filter_blocks(index, 2, {5})) == expected


def test_hot_keys_are_detected_during_snapshot_write(
    spark, tmp_path, awkward_dir, monkeypatch
):
    skewed_columns = {
        name: expr(f"if(id % 3 = 0, 'unknown', {name})") for name in CORE_ATTRIBUTES[:4]
    }
    records = make_person_records(spark, 60_000).withColumns(skewed_columns)
    layout = IndexLayout(CORE_ATTRIBUTES)
    profile = layout.write_records(Store(spark, str(tmp_path)), records)
    block_columns = ["linkage_id", "pass_id", "block_key"]
    hot_keys_df = (
        layout.keys(records, None, None)
        .groupBy(*block_columns)
        .count()
        .filter("count > 10")
    )
    assert (
        to_multiset(zip(profile.hot))
        == to_multiset(hot_keys_df.select(xxhash64(*block_columns)))
        != {}
    )
    assert profile.n_records == [(1, 60_000)]

    monkeypatch.setattr(skew, "UNPROBED_BYTES", 0)
    monkeypatch.setattr(skew, "_probe", None)
    monkeypatch.setattr(saved, "rows_by_linkage", None)
    assert upload_index.build_block_index(spark, awkward_dir).count() > 0


def test_party_filter_is_pushed_down(spark, awkward_dir):
    lines = read_table(spark, awkward_dir, "upload_lines")
    filtered_df = lines.filter(
        partition_filter(["linkage_id", "party_id"], [(1, 2), (2, 1)])
    )
    assert "PushedFilters: [In(linkage_id, [1,2]), In(party_id" in get_executed_plan(
        filtered_df
    )
    assert set(to_multiset(filtered_df.select("linkage_id", "party_id"))) == {
        (1, 2),
        (2, 1),
    }

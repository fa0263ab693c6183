"""Large updates shuffle only affected data and match a full rebuild. All records are synthetic."""

import pytest
from pyspark.sql.functions import col, expr, lit

from samefolk import Store
from samefolk.operators import blocking
from samefolk.plans import redelivery, requests
from samefolk.sources import saved, sorted_files, updates
from samefolk.sources.prepared import MATCH_COLUMNS
from samefolk.sources.saved_index import IndexLayout, SavedIndex
from samefolk.sources.tables import CORE_ATTRIBUTES, LINKAGE_KEY
from tests.support.metrics import measured
from tests.support.tables import to_multiset
from tests.test_update_costs import as_changes, build_store, make_person_records

N_RECORDS = 3_000
N_KEYS = 10 * N_RECORDS


@pytest.fixture
def records(spark, monkeypatch):
    """Return person records in a session that forces the large-table code paths."""
    monkeypatch.setattr(sorted_files, "SIFT_START_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return make_person_records(session, N_RECORDS)


@pytest.fixture
def store(records, tmp_path):
    return build_store(records.sparkSession, tmp_path, records)


def assert_store_matches(store, records):
    assert to_multiset(
        saved.read_records(store).select(*records.columns)
    ) == to_multiset(records)
    rebuilt = blocking.size_blocks(SavedIndex(store).batch_keys(records), LINKAGE_KEY)
    assert to_multiset(saved.read_keys(store)) == to_multiset(rebuilt)
    assert to_multiset(saved.read_index(store)) == to_multiset(
        blocking.drop_singleton_blocks(rebuilt)
    )


def test_erase_records_shuffles_only_affected_blocks(store, records):
    original_max_bytes = store.spark.conf.get("spark.sql.files.maxPartitionBytes")
    with measured(store.spark) as metrics:
        updates.erase_records(store, records.filter("id % 100 = 0")).check()
    assert_store_matches(store, records.filter("id % 100 != 0"))
    assert metrics["shuffleWriteRecords"] < N_KEYS / 10
    assert (
        store.spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
    )


def test_erase_records_preserves_earlier_patches_and_compacts_files(
    store, records, monkeypatch
):
    updates.apply_changes(store, as_changes(records.filter("id % 7 = 0"), deleted=True))
    updates.erase_records(store, records.filter("id % 11 = 0")).check()
    assert_store_matches(store, records.filter("id % 7 != 0 AND id % 11 != 0"))

    monkeypatch.setattr(sorted_files, "MAX_COPIED_FILES", 1)
    updates.erase_records(store, records.filter("id = 1")).check()
    assert len(store.read(saved.INDEX).inputFiles()) == len(
        store.locations(saved.INDEX)
    )


def test_large_change_batches_defer_building_record_keys_table(store, records):
    updated = records.filter("id % 50 = 0").withColumn("town", lit("Elsewhere"))
    with measured(store.spark) as metrics:
        updates.apply_changes(store, as_changes(updated))
    assert metrics["outputRecords"] < 2 * N_RECORDS

    for day, is_deleted in enumerate(["id % 100 = 0", "id = 50"], 1):
        assert not store.has(saved.RECORD_KEYS)
        deletes = as_changes(records.filter(is_deleted), deleted=True)
        updates.apply_changes(store, deletes.withColumn("changed_at", col("id") + day))
    assert store.has(saved.RECORD_KEYS)
    remaining_updated = updated.filter("id % 100 != 0 AND id != 50")
    assert_store_matches(store, records.filter("id % 50 != 0").union(remaining_updated))


def with_small_party(records):
    return records.withColumn("origin", expr("if(id % 100 = 0, 9, origin)"))


def test_erase_parties_shuffles_only_affected_blocks(records, tmp_path):
    records = with_small_party(records)
    store = build_store(records.sparkSession, tmp_path, records)
    with measured(store.spark) as metrics:
        updates.erase_parties(store, [(1, 9)]).check()
    assert_store_matches(store, records.filter("origin != 9"))
    assert metrics["shuffleWriteRecords"] < N_KEYS / 10


def test_bulk_corrections_skip_record_keys_table_and_scope_ids_by_party(
    records, tmp_path
):
    records = records.withColumns({"origin": expr("id % 2"), "id": expr("id DIV 2")})
    store = build_store(records.sparkSession, tmp_path, records)
    is_updated, is_deleted = (
        expr(f"origin = 1 AND id % 50 = {remainder}") for remainder in (0, 1)
    )
    updated = records.filter(is_updated).withColumn("town", lit("Elsewhere"))
    updates.correct_records(store, updated, records.filter(is_deleted))
    assert_store_matches(
        store, records.filter(~is_updated & ~is_deleted).union(updated)
    )
    assert not store.has(saved.RECORD_KEYS)


def test_patch_computes_block_sizes_in_one_shuffle(records, tmp_path):
    index = SavedIndex(
        store := build_store(records.sparkSession, tmp_path, records.filter("id = 1"))
    )
    new_keys = saved.with_key_hash(index.batch_keys(records.filter("id % 2 = 0")))
    with measured(store.spark) as metrics:
        index.patch(new_keys.limit(0), new_keys)
    assert store.read(saved.INDEX_PATCHES).filter("block_size = 2").count() == 20
    # Each new key is shuffled twice for the block lookup, once for sizing and once for the write.
    assert metrics["shuffleWriteRecords"] < 5 * new_keys.count()


def test_redelivery_recomputes_sizes_only_for_changed_blocks(
    records, tmp_path, monkeypatch
):
    records = records.withColumnsRenamed(dict(zip(CORE_ATTRIBUTES, MATCH_COLUMNS)))
    store = Store(records.sparkSession, str(tmp_path))
    match_requests = store.spark.range(1).selectExpr(
        "id AS request_id",
        "1L AS linkage_id",
        "0L AS left_party",
        "array(1L) AS right_parties",
    )
    requests.save_named_party_results(
        store, records.filter("id % 300 != 0"), match_requests
    )
    last_column = MATCH_COLUMNS[-1]
    redelivered = records.filter("id % 300 != 10").union(records.filter("id = 4"))
    redelivered = redelivered.withColumn(
        last_column, expr(f"if(id % 300 = 20, NULL, {last_column})")
    )

    original_size_blocks = blocking.size_blocks
    key_counts = []

    def size_blocks_spy(keys_df, *args):
        key_counts.append(keys_df.count())
        return original_size_blocks(keys_df, *args)

    monkeypatch.setattr(blocking, "size_blocks", size_blocks_spy)
    redelivery.replace_store_data(store, redelivered, match_requests).check()
    assert 0 < sum(key_counts) < N_KEYS / 10
    assert_store_matches(store, redelivered)


def test_adding_party_shuffles_only_affected_blocks(records, tmp_path):
    records = with_small_party(records)
    store = build_store(records.sparkSession, tmp_path, records.filter("origin != 9"))
    with measured(store.spark) as metrics:
        updates.replace_parties(store, [(1, 9)], records)
    assert_store_matches(store, records)
    assert metrics["shuffleWriteRecords"] < N_KEYS / 10


def test_adding_party_to_hashed_index_matches_full_rebuild(records, tmp_path):
    records, store = with_small_party(records), Store(
        records.sparkSession, str(tmp_path)
    )
    salt = "pepper"  # Dummy salt for this test only.
    layout = IndexLayout(CORE_ATTRIBUTES)
    index = SavedIndex.build(store, records.filter("origin != 9"), layout, salt=salt)
    updates.replace_parties(store, [(1, 9)], records, salt)
    assert to_multiset(saved.read_keys(store)) == to_multiset(
        blocking.size_blocks(index.keys(records), LINKAGE_KEY)
    )

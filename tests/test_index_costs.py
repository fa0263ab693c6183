"""Writing an index takes one shuffle and reading it takes none. All records are synthetic."""

import pytest
from pyspark.sql.functions import bit_xor, col, count, expr, lit, xxhash64

from samefolk import Store
from samefolk.operators import blocking
from samefolk.sources import saved, sorted_files, updates
from samefolk.sources.probes import Probe
from samefolk.sources.saved_index import IndexLayout, SavedIndex
from samefolk.sources.tables import (
    ATTRIBUTES,
    CORE_ATTRIBUTES,
    LINKAGE_KEY,
    to_table_columns,
    party_records,
)
from tests.support.metrics import measured
from tests.support.tables import to_multiset
from tests.test_update_costs import as_changes, make_person_records

LAYOUT = IndexLayout(CORE_ATTRIBUTES)
N_RECORDS = 30_000
N_KEYS = 10 * N_RECORDS
# Dummy salt for tests only.
SALT = "pepper"


@pytest.fixture
def store(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Store(session, str(tmp_path))


def test_hashed_index_build_and_patched_read_have_bounded_io(store):
    records = make_person_records(store.spark, N_RECORDS)
    with measured(store.spark) as build_metrics:
        index = SavedIndex.build(store, records, LAYOUT, salt=SALT)
    assert build_metrics["shuffleWriteRecords"] < 1.1 * N_KEYS
    assert build_metrics["outputBytes"] < 36 * N_KEYS

    updates.apply_changes(
        store, as_changes(records.filter("id < 5"), deleted=True), SALT
    )
    checksum_exprs = count("*"), bit_xor(xxhash64(*saved.MEMBER, *saved.FIGURES))
    with measured(store.spark) as read_metrics:
        actual = to_multiset(saved.read_keys(store).select(*checksum_exprs))
    rebuilt = blocking.size_blocks(index.keys(records.filter("id >= 5")), LINKAGE_KEY)
    assert actual == to_multiset(rebuilt.select(*checksum_exprs))
    assert read_metrics["shuffleWriteBytes"] < 5 * N_KEYS


def test_block_larger_than_bucket_is_written_by_multiple_tasks(
    store, small_is_hot, monkeypatch
):
    monkeypatch.setattr(sorted_files, "BUCKET_ROWS", 100)
    store.spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = make_person_records(store.spark, 500).withColumn("town", lit("same"))
    index = SavedIndex.build(store, records, IndexLayout(["town"], width=1)).read()
    assert to_multiset(index.select("block_size", "origins")) == {
        (500, (0, 1, 2, 3)): 500
    }
    assert len(index.inputFiles()) > 3


def test_probe_does_not_shuffle_index(store):
    null_columns = {
        name: lit(None).cast("string") for name in ATTRIBUTES[len(CORE_ATTRIBUTES) :]
    }
    records = make_person_records(store.spark, N_RECORDS).withColumns(null_columns)
    match_columns = lit(list(CORE_ATTRIBUTES)).alias("match_columns")
    linkages = store.spark.range(1, 2).select(
        col("id").alias("linkage_id"), match_columns
    )
    is_probe_record = expr("id < 200 AND id % 2 = 0")
    SavedIndex.build(
        store, records.filter(~is_probe_record), IndexLayout(), linkages, SALT
    )
    probe_path = Probe.of(
        records.filter(is_probe_record), IndexLayout(), linkages, SALT
    ).save()
    with measured(store.spark) as metrics:
        matches = Probe.load(store.spark, probe_path).against(store)
        matches = to_multiset(matches.select("id", "best_id", "matching_columns"))
    assert matches == to_multiset((i, i + 1, 5) for i in range(0, 200, 2))
    assert metrics["shuffleWriteRecords"] < N_KEYS / 10


def test_read_skips_shuffle_when_input_has_enough_files(spark, tmp_path):
    records = to_table_columns(make_person_records(spark, N_RECORDS)).repartition(
        spark.sparkContext.defaultParallelism
    )
    records.write.parquet(str(tmp_path / "party_records.parquet"))
    with measured(spark) as metrics:
        assert (
            len(party_records(spark, str(tmp_path)).select("id").collect()) == N_RECORDS
        )
    assert metrics["shuffleWriteBytes"] == 0

"""Withdrawals and data replacement across independent runs, each with its own Store instance.

All personal data is synthetic.
"""

import shutil
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from samefolk import Store, UnfinishedErasure
from samefolk.plans import (
    redelivery,
    redelivery_sql,
    requests,
    upload_index,
)
from samefolk.sources import saved, updates, withdrawals
from samefolk.sources.tables import CORE_ATTRIBUTES, party_records
from samefolk.streaming.current import CurrentIndex
from tests.support import awkward
from tests.support.awkward import START
from tests.support.tables import to_multiset, sql_multiset, write_rows, write_tables
from tests.test_saved_jobs import index_matches_rebuild, write_two_party_uploads

SHARED_ATTRIBUTES = ("Ann", "Lee", "1980-01-02")
RECORDS = [
    (1, 1, 1, *SHARED_ATTRIBUTES, "Oak"),
    (2, 1, 2, *SHARED_ATTRIBUTES, "Secretway"),
    (3, 1, 3, *SHARED_ATTRIBUTES, "Elm"),
    (4, 2, 2, *SHARED_ATTRIBUTES, "Ash"),
    (5, 2, 1, *SHARED_ATTRIBUTES, "Fir"),
]
CHANGES = [
    (
        change_id,
        record_id,
        1,
        party,
        deleted,
        *SHARED_ATTRIBUTES,
        street,
        *[None] * 4,
        START,
        START,
    )
    for change_id, record_id, party, deleted, street in [
        (11, 2, 2, False, "Secretlane"),
        (12, 6, 2, False, "Secretroad"),
        (13, 7, 1, False, "Yew"),
    ]
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "in",
        linkages=[(i, "trial", 1, list(CORE_ATTRIBUTES)) for i in (1, 2)],
        participants=[(1, 1, 2, False, START)],
        match_requests=[(i, i, 1, START) for i in (1, 2)],
        request_parties=[(1, 2), (2, 2)],
        party_records=RECORDS,
        record_changes=CHANGES,
    )


def delete_paths_externally(paths):
    for path in paths:
        shutil.rmtree(urlparse(path).path)


def is_on_disk(folder, value):
    return any(
        value in str(pq.ParquetFile(f).read().to_pylist())
        for f in folder.rglob("*.parquet")
    )


def read_saved_ids(spark, output_dir):
    store = Store(spark, str(output_dir))
    assert index_matches_rebuild(store)
    return sorted(row.id for row in saved.read_records(store).collect())


def test_withdrawal_cascades_to_linkage_results_and_exports(spark, tmp_path):
    files = {
        (1, 1): ["a,b,c,d,e"],
        (1, 2): ["a,b,c,d,Secret", '"Secret'],
        (2, 1): ["a,b,c"],
    }
    data_dir = write_two_party_uploads(tmp_path, files | {(2, 2): ["a,b,c"]})
    output_dir = tmp_path / "out"
    requests.answer_match_requests(spark, data_dir, str(output_dir))
    upload_index.export_block_chunks(spark, data_dir, str(output_dir))
    delete_paths_externally(
        updates.erase_parties(Store(spark, str(output_dir)), [(1, 2)]).left_behind
    )
    store = Store(spark, str(output_dir))
    status = store.read(saved.REQUEST_STATUS).select("request_id", "status")
    assert sorted(status.collect()) == [(1, "FAILED"), (2, "COMPLETED")]
    assert set(to_multiset(store.read(saved.MATCHES).select("request_id"))) == {(2,)}
    assert set(to_multiset(store.read(updates.BLOCK_CHUNKS).select("linkage_id"))) == {
        (2,)
    }
    requests.answer_match_requests(spark, data_dir, str(output_dir))
    assert not is_on_disk(output_dir, "Secret")


def test_stream_does_not_reingest_withdrawn_party(spark, tmp_path):
    output_dir = tmp_path / "out"
    landing_dir = tmp_path / "landing"
    write_rows(landing_dir / "first.parquet", "record_changes", CHANGES)
    job = CurrentIndex(Store(spark, str(output_dir)))
    assert job.drain(str(landing_dir)).count() == 3
    assert job.withdraw([(1, 2)]).is_finished
    write_rows(landing_dir / "again.parquet", "record_changes", CHANGES)
    restarted_job = CurrentIndex(Store(spark, str(output_dir)))
    assert (
        restarted_job.drain(str(landing_dir)).isEmpty()
        and restarted_job.records().count() == 1
    )
    assert not is_on_disk(output_dir, "Secret")


def test_redelivery_matches_full_rebuild(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    tables = awkward.tables()
    old_matches = requests.answer_requests_named_parties(
        spark, awkward_dir, output_dir
    ).collect()
    with pytest.raises(UnfinishedErasure) as exc_info:
        redelivery.replace_linkage_data(spark, awkward_dir, output_dir)
    delete_paths_externally(exc_info.value.paths)
    store = Store(spark, output_dir)
    changes = store.read(updates.RESULT_CHANGES).collect()
    assert to_multiset(changes) == sql_multiset(
        awkward_dir, redelivery_sql.REPLACE_LINKAGE_DATA
    )

    records = {row[0]: row for row in tables["party_records"]}
    for change in sorted(tables["record_changes"], key=lambda row: (row[-2], row[0])):
        records[change[1]] = None if change[4] else (*change[1:4], *change[5:-2])
    tables["party_records"] = list(filter(None, records.values()))
    rebuilt_dir = str(tmp_path / "fresh")
    requests.answer_requests_named_parties(
        spark, write_tables(tmp_path, **tables), rebuilt_dir
    )
    rebuilt_store = Store(spark, rebuilt_dir)
    for name in (saved.SNAPSHOTS, saved.INDEX, saved.MATCHES):
        assert to_multiset(store.read(name)) == to_multiset(rebuilt_store.read(name))
    merged = {row[:2]: row[2:] for row in old_matches} | {
        row[:2]: row[3:] for row in changes
    }
    current_matches = [
        (*key, *values) for key, values in merged.items() if values[0] is not None
    ]
    assert to_multiset(current_matches) == to_multiset(
        rebuilt_store.read(saved.MATCHES)
    )
    assert redelivery.replace_linkage_data(spark, awkward_dir, output_dir).isEmpty()


def test_interrupted_redelivery_preserves_previous_state(
    spark, data_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    requests.answer_requests_named_parties(spark, data_dir, str(output_dir))
    original_store = Store(spark, str(output_dir))

    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    monkeypatch.setattr(saved, "write_matches", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        redelivery.replace_linkage_data(spark, data_dir, str(output_dir))
    assert Store(spark, str(output_dir)).next_commit == original_store.next_commit
    delete_paths_externally(withdrawals.leftovers(original_store))
    assert (
        not is_on_disk(output_dir, "Secretlane")
        and original_store.read(saved.MATCHES).count() == 4
    )


def test_redelivery_within_same_run_purges_replaced_data(spark, data_dir, tmp_path):
    changes = redelivery.replace_linkage_data(spark, data_dir, str(tmp_path / "out"))
    change_kinds = changes.select("record_id", "change_kind")
    assert sorted(change_kinds.collect()) == [
        (2, "changed"),
        (6, "added"),
        (7, "added"),
    ]
    assert not is_on_disk(tmp_path / "out", "Secretway")

"""Table writes are atomic, and a run deletes only the folders it created."""

from types import SimpleNamespace

import pytest

from samefolk import Store, scratch_scope
from samefolk.runtime import folders
from samefolk.runtime.scratch import materialize, run_concurrently
from samefolk.sources import keyed_tables, saved, sorted_files
from samefolk.sources.store import MissingTable
from tests.support.tables import to_multiset


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "with space"))


def rows(spark, *values):
    values_sql = ", ".join(
        f"({linkage}L, {origin}L, '{record_id}')"
        for linkage, origin, record_id in values
    )
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(linkage_id, origin, id)")


def test_partition_overwrite_preserves_other_partitions(spark, store):
    saved.write_records(
        store, rows(spark, (1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (-3, 1, "d"))
    )
    before = saved.read_records(store)
    saved.write_records(store, rows(spark, (1, 2, "B")), only=[(1, 2), (2,)])
    assert to_multiset(saved.read_records(Store(spark, store.root))) == to_multiset(
        [(1, 1, "a"), (1, 2, "B"), (-3, 1, "d")]
    )
    assert before.count() == 4


def test_failed_transaction_rolls_back_to_last_commit(spark, store):
    store.replace("one", spark.range(1))
    with pytest.raises(Exception, match="disk lost"), store.transaction():
        store.replace("one", spark.range(5))
        assert Store(spark, store.root).read("one").count() == 1
        store.replace(
            "two",
            spark.range(5).selectExpr("if(id = 4, raise_error('disk lost'), id) AS id"),
        )
    for reader in (store, Store(spark, store.root)):
        assert reader.read("one").count() == 1
        assert not reader.has("two")


def test_concurrent_writer_is_rejected(spark, store):
    other_writer = Store(spark, store.root)
    store.replace("one", spark.range(1))
    with pytest.raises(FileExistsError):
        other_writer.replace("one", spark.range(2))


def test_run_removes_only_its_own_old_commit_files(spark, store, monkeypatch):
    monkeypatch.setattr("samefolk.sources.store.KEPT_COMMITS", 2)
    store.set_note("step", {"n": 0})
    active_store = Store(spark, store.root)
    stale_store = Store(spark, store.root)
    for n in range(1, 6):
        active_store.set_note("step", {"n": n})
    files = folders.find(spark, f"{store.root}/_commits", "*.json")
    assert [int(name.removesuffix(".json")) for name in files] == [1, 5, 6]
    with pytest.raises(FileExistsError):
        stale_store.set_note("step", {"n": -1})
    assert Store(spark, store.root).note("step") == {"n": 5}


def test_read_warns_if_some_snapshots_are_missing_and_raises_if_all_are(
    spark, store, caplog
):
    with pytest.raises(MissingTable):
        saved.read_index(store)
    saved.write_records(store, rows(spark, (1, 1, "a"), (1, 3, "c")))
    assert to_multiset(saved.read_records(store, [(1, 1), (1, 2)])) == to_multiset(
        [(1, 1, "a")]
    )
    assert "party 2 has no snapshot in linkage 1" in caplog.text
    with pytest.raises(MissingTable):
        saved.read_records(store, [(1, 2)])


def test_erase_replaced_deletes_only_folders_from_current_run(spark, store):
    saved.write_records(store, rows(spark, (1, 1, "a"), (1, 2, "b"), (1, 3, "c")))
    paths = dict(store.locations(saved.SNAPSHOTS))
    store.drop(saved.SNAPSHOTS, [(1, 1)])
    assert store.erase_replaced(saved.SNAPSHOTS) == []
    reopened_store = Store(spark, store.root)
    reopened_store.drop(saved.SNAPSHOTS, [(1, 2)])
    assert reopened_store.erase_replaced(saved.SNAPSHOTS) == [paths[1, 2]]
    assert [folders.exists(spark, path) for path in paths.values()] == [
        False,
        True,
        True,
    ]


def test_untracked_folder_cannot_be_removed(spark, tmp_path):
    with pytest.raises(PermissionError):
        folders.RunFolderTracker(spark).remove(str(tmp_path))


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        file = scoped_df.inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in file
    assert not folders.exists(spark, file)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_upserts_survive_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("samefolk.sources.store.MERGE_FACTOR", 2)
    table = keyed_tables.KeyedTable(store, "blocks", ["linkage_id"])
    expected = {}
    for step in range(6):
        key, deleted_key = step % 3, (step + 1) % 4
        expected.pop(deleted_key, None)
        expected[key] = [(key, step, "a"), (key, step, "b")]
        table.upsert(
            rows(spark, *expected[key]), cleared=rows(spark, (deleted_key, 0, ""))
        )
        table.compact_if_due()
        assert to_multiset(table.read()) == to_multiset(
            row for key_rows in expected.values() for row in key_rows
        )
        assert len(store.locations("blocks")) < 3


def test_lookup_prunes_buckets_by_key(spark, store, monkeypatch):
    monkeypatch.setattr(sorted_files, "BUCKET_ROWS", 100)
    table = keyed_tables.KeyedTable(store, "values", ["id"])
    table.upsert(spark.range(1600).selectExpr("id", "'old' AS value"), n_rows=1600)
    table.upsert(spark.range(400).selectExpr("id", "'new' AS value"), n_rows=400)
    assert len(store.locations("values")) == 16 + 4
    result_df = table.read(spark.range(7, 8))
    assert (result_df.collect(), len(result_df.inputFiles())) == ([(7, "new")], 2)
    assert to_multiset(table.read().select("value")) == {("old",): 1200, ("new",): 400}


def test_append_compaction_bounds_folder_count(spark, store, monkeypatch):
    monkeypatch.setattr("samefolk.sources.store.MERGE_FACTOR", 3)
    for n in range(27):
        store.append("log", spark.range(n, n + 1, 1, 1))
        store.merge_appends("log")
        assert len(store.locations("log")) <= 6
    assert len(store.locations("log")) == 1
    assert to_multiset(store.read("log")) == to_multiset(zip(range(27)))

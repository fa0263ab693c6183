"""Record-level updates and erasure in a saved index. All records and salts are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import samefolk
from samefolk import BlockIndex, Store
from samefolk.cli import main
from samefolk.operators import retrieval
from samefolk.runtime.frames import create_params_df
from samefolk.sources import saved, sorted_files, updates, withdrawals
from samefolk.sources.saved_index import IndexLayout
from samefolk.sources.tables import CORE_ATTRIBUTES
from tests.support.metrics import measured
from tests.support.parties import COLUMNS
from tests.support.tables import to_multiset
from tests.test_kept_index import build, get_index_state
from tests.test_saved_jobs import index_matches_rebuild
from tests.test_update_costs import as_changes, build_store, make_person_records

SCHEMA = ", ".join(f"`{name}` string" for name in ["number", *COLUMNS])


def table(spark, rows):
    return create_params_df(
        spark, [(key, *values) for key, values in rows.items()], SCHEMA
    )


def tables(spark, party_rows):
    return {party: table(spark, rows) for party, rows in party_rows.items()}


def make_keys_df(spark, keys):
    return create_params_df(spark, zip(keys), "number string")


def find_files_containing(folder, value):
    files = folder.rglob("*.parquet")
    return [
        file for file in files if value in str(pq.ParquetFile(file).read().to_pylist())
    ]


@pytest.mark.parametrize("salt, fold_bytes", [(None, 2**40), ("pepper", 1)])
def test_party_updates_with_overlapping_ids_match_full_rebuild(
    spark, tmp_path, monkeypatch, salt, fold_bytes
):
    monkeypatch.setattr(updates, "FOLD_BYTES", fold_bytes)
    monkeypatch.setattr(sorted_files, "SEEK_START_BYTES", 0)
    monkeypatch.setattr(sorted_files, "SEEK_BYTES", 1)
    rng = random.Random(0)
    ids = [f"r{n}" for n in range(16)]

    def make_random_rows(n):
        return {
            key: rng.choices(["a", "b", "c", None], k=5) for key in rng.sample(ids, n)
        }

    party_rows = {party: make_random_rows(10) for party in (1, 2, 3)}
    path = build(tables(spark, party_rows), tmp_path / "kept", salt).store.root
    for party in (1, 2, 1):
        upserts, deleted_ids = make_random_rows(8), [*rng.sample(ids, 3), None]
        merged = party_rows[party] | upserts
        party_rows[party] = {
            key: row for key, row in merged.items() if key not in deleted_ids
        }
        index = BlockIndex.load(spark, path)
        index.update_party(
            party,
            "number",
            table(spark, upserts),
            make_keys_df(spark, deleted_ids * 2),
            salt,
        )
    rebuilt = build(tables(spark, party_rows), tmp_path / "rebuilt", salt)
    assert get_index_state(index) == get_index_state(rebuilt)
    for left, rights in [(1, {2}), (3, {1, 2})]:
        assert (
            to_multiset(index.linking(left, rights))
            == to_multiset(rebuilt.linking(left, rights))
            != {}
        )


def test_correction_reports_changed_blocks(spark, tmp_path):
    index = build(tables(spark, {1: {"p": "abcde"}, 2: {"q": "abcxx"}}), tmp_path, None)
    inserts_df = index.records.filter("origin = 1").selectExpr(
        "2 AS origin", "* EXCEPT (origin)"
    )
    (block,) = index.correct(inserts_df, index.records.filter("origin = 1")).collect()
    assert block[2:] == ("changed", 2, 2, 1, 1)
    assert index.update_party(1, "number").isEmpty()


def test_requests_still_use_data_skipping_after_patch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sorted_files, "SEEK_START_BYTES", 0)
    records = make_person_records(spark, 20_000, n_parties=8)
    store = build_store(
        spark, tmp_path, records, IndexLayout(CORE_ATTRIBUTES, by_parties=True)
    )
    copied_df = records.filter("origin = 2").limit(1)
    copied_df = copied_df.selectExpr(
        "-1L AS id", "5L AS origin", "* EXCEPT (id, origin, street, town)"
    )
    updates.apply_changes(
        store, as_changes(copied_df.selectExpr("*", "'x' AS street", "'y' AS town"))
    )
    with measured(spark) as full_scan_metrics:
        expected = to_multiset(retrieval.filter_blocks(saved.read_index(store), 2, {5}))
    index = saved.read_for_request(store, 1, 2, {5})
    with measured(spark) as pruned_scan_metrics:
        assert to_multiset(retrieval.filter_blocks(index, 2, {5})) == expected
    assert index.filter("id = -1").count() == 1
    assert pruned_scan_metrics["inputRecords"] < full_scan_metrics["inputRecords"] / 5


@pytest.mark.parametrize("salt", [None, "pepper"])
def test_erased_records_are_not_reingested_by_later_runs(spark, tmp_path, salt):
    sensitive_row = ["a", "b", "c", "Hidden Lane", "e"]
    party_rows = {1: {"p": sensitive_row, "q": "abcyy"}, 2: {"p": "abcxx"}}
    expected = build(
        tables(spark, party_rows | {1: {"q": "abcyy"}}), tmp_path / "rebuilt", salt
    )
    index = build(tables(spark, party_rows), folder := tmp_path / "kept", salt)
    key = (
        saved.read_keys(index.store)
        .filter("origin = 1 AND id = 'p' AND pass_id = 1")
        .first()
    )
    assert find_files_containing(folder, key.block_key)

    assert index.erase_records(
        1, "number", make_keys_df(spark, ["p", "p", "not yet", None])
    ).is_finished
    assert get_index_state(index) == get_index_state(expected)
    resubmitted_df = table(spark, {"p": sensitive_row, "not yet": sensitive_row})
    BlockIndex.load(spark, str(folder)).update_party(
        1, "number", resubmitted_df, salt=salt
    )
    BlockIndex.load(spark, str(folder)).add_party(
        1, table(spark, party_rows[1]), "number", salt
    )
    assert get_index_state(
        build(tables(spark, party_rows), folder, salt)
    ) == get_index_state(expected)
    assert not find_files_containing(
        folder, key.block_key
    ) and not find_files_containing(folder, "Hidden Lane")
    with pytest.raises(ValueError, match="their own"):
        samefolk.build_index(tables(spark, party_rows), COLUMNS).save(str(folder))


def test_erasure_reports_leftover_files_and_logs_rejected_changes_once(spark, tmp_path):
    records = make_person_records(spark, 10)
    root = build_store(spark, tmp_path, records).root
    changes = as_changes(records)
    updates.apply_changes(Store(spark, root), changes.filter("id < 5"))
    assert not updates.erase_records(
        Store(spark, root), records.filter("id IN (3, 7)")
    ).is_finished
    for _ in range(2):
        updates.apply_changes(store := Store(spark, root), changes)
    assert to_multiset(
        withdrawals.refused_changes(store).read().select("change_id")
    ) == to_multiset([(3,), (7,)])
    assert {row.id for row in saved.read_records(store).collect()} == set(range(10)) - {
        3,
        7,
    }
    assert index_matches_rebuild(store)


def test_record_changes_reject_generated_ids_and_unknown_parties(spark, tmp_path):
    party_dfs = tables(spark, {1: {"0": "abcde"}, 2: {"1": "abcde"}})
    index = samefolk.build_index(party_dfs, COLUMNS).save(str(tmp_path))
    with pytest.raises(ValueError, match="no ids of their own"):
        index.update_party(1, "number", party_dfs[1])
    with pytest.raises(ValueError, match="no ids of their own"):
        index.erase_records(1, "number", party_dfs[1])
    with pytest.raises(ValueError, match="not in the index"):
        index.update_party(3, "number", party_dfs[1])


def test_cli_updates_and_erases_records(spark, tmp_path):
    for file_no, line in enumerate(["p,a,b,c,x,x", "p,a,b,c,d,e", "p,v,w,x,y,z"]):
        (tmp_path / f"{file_no}.csv").write_text(f"ref,{','.join(COLUMNS)}\n{line}\n")
    folder = f"{tmp_path}/index"
    id_args = ["--id-column", "ref"]
    party_args = [f"--party={party}={tmp_path}/{party}.csv" for party in (1, 2)]
    main(["index", *party_args, "--columns", *COLUMNS, *id_args, "--output", folder])
    common_args = ["--index", folder, "--party", "2", *id_args]
    main(
        [
            "update-party",
            *common_args,
            "--changed",
            f"{tmp_path}/0.csv",
            "--result",
            f"{tmp_path}/new",
        ]
    )
    assert [
        row.change_kind for row in spark.read.parquet(f"{tmp_path}/new").collect()
    ] == ["added"]
    with pytest.raises(SystemExit) as exc_info:
        main(["erase-records", f"{tmp_path}/0.csv", *common_args])
    assert exc_info.value.code == 3
    assert to_multiset(
        BlockIndex.load(spark, folder).records.select("origin", "id")
    ) == to_multiset([(1, "p")])

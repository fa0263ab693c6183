"""Tests for probing and updating a persisted index of user tables. All salts are dummy values."""

import random

import pytest

import samefolk
from samefolk import BlockIndex, Probe, make_probe
from samefolk.cli import main
from samefolk.sources import saved
from tests.support import parties
from tests.support.parties import COLUMNS
from tests.support.tables import to_multiset
from tests.test_api import members


@pytest.fixture(scope="module")
def traps(spark):
    return parties.tables(spark, parties.EDGE_CASES)


def build(tables, path, salt):
    if salt is None:
        return samefolk.build_index(tables, COLUMNS, id_column="number").save(str(path))
    return samefolk.build_hashed_index(tables, COLUMNS, salt, "number").save(str(path))


def get_index_state(index):
    return (
        set(index.parties),
        to_multiset(saved.read_keys(index.store)),
        to_multiset(index.records or []),
    )


@pytest.mark.parametrize("salt", [None, "pepper"])
def test_add_and_remove_party_match_full_rebuild(spark, traps, tmp_path, salt):
    def build_for_parties(*origins):
        return build({n: traps[n] for n in origins}, tmp_path / str(sum(origins)), salt)

    path = build_for_parties(1, 3).store.root
    for _ in range(2):
        BlockIndex.load(spark, path).add_party(2, traps[2], "number", salt)
    assert get_index_state(BlockIndex.load(spark, path)) == get_index_state(
        build_for_parties(1, 2, 3)
    )
    assert not BlockIndex.load(spark, path).remove_party(1).is_finished
    index = BlockIndex.load(spark, path)
    assert get_index_state(index) == get_index_state(build_for_parties(2, 3))
    unsaved_index = samefolk.build_index(traps, COLUMNS, id_column="number")
    assert members(index, 2, {3}) == members(unsaved_index, 2, {3}, "requested") != ""
    with pytest.raises(ValueError, match="withdrawn"):
        index.add_party(1, traps[1], "number", salt)
    index.readmit(1)
    index.add_party(1, traps[1], "number", salt)
    assert set(index.parties) == {1, 2, 3}


def test_party_removal_completes_in_run_that_saved_index(traps, tmp_path):
    assert build(traps, tmp_path, None).remove_party(2).is_finished
    assert not list(tmp_path.glob("snapshots/*/*/origin=2"))


def test_overwriting_plain_index_with_hashed_index_drops_records(traps, tmp_path):
    build(traps, tmp_path, None)
    index = build(traps, tmp_path, "pepper")
    index.add_party(9, traps[1], "number", "pepper")
    assert index.records is None
    for kwargs in [{"salt": "pepper"}, {"id_column": "number", "salt": "nutmeg"}]:
        with pytest.raises(ValueError):
            index.add_party(8, traps[1], **kwargs)


@pytest.mark.parametrize("width", [2, 3])
def test_probe_matches_brute_force_and_is_read_only(spark, tmp_path, width):
    rng = random.Random(width)
    columns = list("uvwxyz")
    rows_by_party = {
        party: [
            (f"r{i}", *rng.choices(["a", "A", "", "a|", None], k=6)) for i in range(40)
        ]
        for party in range(3)
    }
    schema = ", ".join(f"{name} string" for name in ["ref", *columns])
    probe_df, *indexed_dfs = (
        spark.createDataFrame(rows_by_party[party], schema) for party in range(3)
    )
    index = samefolk.build_hashed_index(
        dict(enumerate(indexed_dfs, 1)), columns, "pepper", "ref", width
    )
    index.save(str(tmp_path / "index"))
    make_probe(probe_df, columns, "pepper", "ref", width).save(str(tmp_path / "probe"))
    files_before = {
        file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    }

    expected = []
    for record, party in (
        (record, party) for record in rows_by_party[0] for party in (1, 2)
    ):
        scores = {
            candidate[0]: sum(
                a == b and a is not None for a, b in zip(record[1:], candidate[1:])
            )
            for candidate in rows_by_party[party]
        }
        best_ref = min(scores, key=lambda ref: (-scores[ref], ref))
        expected += [(record[0], party, best_ref, scores[best_ref])] * (
            scores[best_ref] >= width
        )
    probe = Probe.load(spark, str(tmp_path / "probe"))
    assert (
        to_multiset(BlockIndex.load(spark, str(tmp_path / "index")).probe(probe))
        == to_multiset(expected)
        != {}
    )
    assert files_before == {
        file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    }
    assert not any(b"pepper" in content for content in files_before.values())


def test_rejects_probe_with_mismatched_key_config(traps, tmp_path):
    index = build(traps, tmp_path / "hashed", "pepper")
    for columns, salt, width, message in [
        (COLUMNS, "nutmeg", 3, "another salt"),
        (COLUMNS, "pepper", 2, "other passes"),
        (COLUMNS[::-1], "pepper", 3, "other passes"),
    ]:
        with pytest.raises(ValueError, match=message):
            index.probe(make_probe(traps[1], columns, salt, "number", width))
    with pytest.raises(ValueError, match="folder of its own"):
        make_probe(traps[1], COLUMNS, "pepper", "number").save(index.store.root)


def test_probing_many_duplicates_avoids_pair_explosion(spark, tmp_path):
    duplicates = spark.range(30_000).selectExpr(
        "id AS number", *[f"'same' AS `{c}`" for c in COLUMNS]
    )
    index = build(
        {1: duplicates, 2: duplicates.filter("number > 6")}, tmp_path, "pepper"
    )
    matches = index.probe(make_probe(duplicates, COLUMNS, "pepper", "number")).drop(
        "id"
    )
    assert to_multiset(matches.groupBy(*matches.columns).count()) == to_multiset(
        [(1, 0, 5, 30_000), (2, 7, 5, 30_000)]
    )


def test_cli_add_party_remove_party_and_probe(spark, tmp_path, capsys):
    (tmp_path / "salt").write_text("pepper\n")
    for party, line in enumerate(
        ["p,a,b,c,d,e", "q,a,b,c,x,x", "r,v,w,x,y,z", "s,a,b,c,d,x"]
    ):
        (tmp_path / f"{party}.csv").write_text(f"ref,{','.join(COLUMNS)}\n{line}\n")
    hash_args = ["--id-column", "ref", "--salt-file", f"{tmp_path}/salt"]
    key_args = ["--columns", *COLUMNS, *hash_args]
    index_args = ["--index", f"{tmp_path}/index"]
    party_args = [f"--party={party}={tmp_path}/{party}.csv" for party in (1, 2)]
    main(["index", *party_args, *key_args, "--output", f"{tmp_path}/index"])
    main(["leftovers", f"{tmp_path}/index"])
    main(["add-party", *index_args, f"--party=3={tmp_path}/3.csv", *hash_args])
    with pytest.raises(SystemExit) as exc_info:
        main(["remove-party", *index_args, "--party", "1"])
    assert exc_info.value.code == 3 and "/index/write=" in capsys.readouterr().out
    main(["hash", f"{tmp_path}/0.csv", *key_args, "--output", f"{tmp_path}/probe"])
    main(
        [
            "probe",
            *index_args,
            "--hashes",
            f"{tmp_path}/probe",
            "--result",
            f"{tmp_path}/found",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/found").collect() == [("p", 3, "s", 4)]

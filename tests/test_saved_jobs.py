"""Tests for persisted job output and for interrupted, repeated and partial runs."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from samefolk import Store
from samefolk.operators import blocking
from samefolk.operators.blocking import group_blocks, build_index_from_records
from samefolk.plans import (
    cleaning,
    experiments,
    requests,
    requests_sql,
    upload_index,
    upload_index_sql,
    uploads,
)
from samefolk.plans.upload_index import STATUS_TABLE, IndexBuilder
from samefolk.runtime import folders
from samefolk.sources import saved
from samefolk.sources.column_types import apply_inferred_types
from samefolk.sources.tables import CORE_ATTRIBUTES, LINKAGE_KEY
from tests.support.awkward import HEADER, START
from tests.support.tables import to_multiset, read_rows, sql_multiset, write_tables


def index_matches_rebuild(store):
    rebuilt = build_index_from_records(
        saved.read_records(store), CORE_ATTRIBUTES, LINKAGE_KEY
    )
    return to_multiset(saved.read_index(store)) == to_multiset(rebuilt)


def inject_indexing_failure(monkeypatch, linkage_id):
    original_size_blocks = blocking.size_blocks

    def failing_size_blocks(keys_df, *args):
        failure_expr = expr(
            f"if(linkage_id = {linkage_id}, raise_error('disk lost'), block_size)"
        )
        return original_size_blocks(keys_df, *args).withColumn(
            "block_size", failure_expr
        )

    monkeypatch.setattr(blocking, "size_blocks", failing_size_blocks)


def write_two_party_uploads(folder, files):
    """Write linkage tables for accepted parties 1 and 2 from ``{(linkage, party): lines}``."""
    linkage_ids = {linkage_id for linkage_id, _ in files}
    return write_tables(
        folder,
        linkages=[(i, "trial", 1, list(CORE_ATTRIBUTES)) for i in linkage_ids],
        participants=[
            (10 * i + party, i, party, True) for i in linkage_ids for party in (1, 2)
        ],
        match_requests=[(i, i, 1, START) for i in linkage_ids],
        request_parties=[(i, 2) for i in linkage_ids],
        upload_lines=[
            (*key, "a.csv", *line)
            for key, lines in files.items()
            for line in enumerate([HEADER, *lines])
        ],
    )


def test_interrupted_index_build_resumes(spark, awkward_dir, tmp_path, monkeypatch):
    builder = IndexBuilder.from_tables(spark, awkward_dir, str(tmp_path))
    builder.ingest()

    def raise_interrupt(states):
        raise KeyboardInterrupt

    monkeypatch.setattr(builder, "_record", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        builder.index()
    assert list(tmp_path.glob("index/**/*.parquet"))
    assert not Store(spark, str(tmp_path)).has(saved.INDEX)

    report = upload_index.resume_index_builds(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert to_multiset(row[:5] for row in report) == sql_multiset(
        awkward_dir, upload_index_sql.BUILD_COUNTS
    )
    assert all(
        (row.status == "FAILED") == (row.error_message is not None) for row in report
    )
    assert Store(spark, str(tmp_path)).locations(
        saved.SNAPSHOTS
    ) == builder.store.locations(saved.SNAPSHOTS)

    files_before = set(tmp_path.rglob("*.parquet"))
    assert to_multiset(
        upload_index.resume_index_builds(spark, awkward_dir, str(tmp_path))
    ) == to_multiset(report)
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_failed_linkage_does_not_block_other_linkages(spark, tmp_path, monkeypatch):
    data_dir = write_two_party_uploads(
        tmp_path / "in", {(i, party): ["a,b,c,d,e"] for i in (1, 2) for party in (1, 2)}
    )
    inject_indexing_failure(monkeypatch, 2)
    with pytest.raises(ExceptionGroup):
        upload_index.build_block_index(spark, data_dir, str(tmp_path / "out"))
    store = Store(spark, str(tmp_path / "out"))
    assert to_multiset(
        group_blocks(saved.read_index(store), LINKAGE_KEY).select("linkage_id")
    ) == {(1,): 10}
    completed, failed = sorted(store.read(STATUS_TABLE).collect())
    assert (
        completed.status == "COMPLETED"
        and spark.read.parquet(completed.index_path).count() == 20
    )
    assert failed.status == "FAILED" and "disk lost" in failed.error_message


def test_single_party_rerun_overwrites_only_its_snapshot(spark, tmp_path):
    first_dir = write_two_party_uploads(
        tmp_path / "first", {(1, 1): ["old", '"open'], (1, 2): ["old"]}
    )
    second_dir = write_two_party_uploads(
        tmp_path / "second", {(1, 1): ["new"], (1, 2): ["new", "newer"]}
    )
    output_dir = str(tmp_path / "out")
    upload_index.ingest_party_uploads(spark, first_dir, output_dir)
    records = upload_index.ingest_party_uploads(
        spark, second_dir, output_dir, linkage_id=1, party_id=2
    )
    assert to_multiset(records.select("origin", "c1")) == to_multiset(
        [(1, "old"), (2, "new"), (2, "newer")]
    )
    assert to_multiset(Store(spark, output_dir).read("malformed_lines")) == to_multiset(
        [(1, 1, "a.csv", 2, '"open')]
    )


def test_resume_after_single_party_ingest_reads_remaining_parties(spark, tmp_path):
    files = {(1, 1): ["a,b,c,d,e"], (1, 2): ["a,b,c,x,y", "f,g,h,i,j"]}
    data_dir = write_two_party_uploads(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    upload_index.ingest_party_uploads(
        spark, data_dir, output_dir, linkage_id=1, party_id=1
    )
    report = upload_index.resume_index_builds(spark, data_dir, output_dir)
    assert report.collect() == [(1, "COMPLETED", 3, 1, 2, None)]


def test_type_inference_preserves_numeric_precision(spark):
    rows = [
        (1, "12345678901234567890", "12345678901234567890.50"),
        (1, "+012345678901234567891", "1e400"),
        (1, "-0", "-1.50"),
        (2, "-007", "12345678901234567891"),
        (2, "100", "0100"),
    ]
    records = spark.createDataFrame(rows, "origin long, whole string, mixed string")
    assert to_multiset(
        apply_inferred_types(records, ["whole", "mixed"], [])
    ) == to_multiset(
        [
            (1, "12345678901234567890", "12345678901234567890.5"),
            (1, "12345678901234567891", "1e400"),
            (1, "0", "-1.5"),
            (2, "-7", "12345678901234567891"),
            (2, "100", "100.0"),
        ]
    )


def test_saving_headerless_datasets_is_idempotent(spark, awkward_dir, tmp_path):
    first_result = to_multiset(
        uploads.read_headerless_datasets(spark, awkward_dir, str(tmp_path))
    )
    assert (
        to_multiset(uploads.read_headerless_datasets(spark, awkward_dir, str(tmp_path)))
        == first_result
        != {}
    )


def test_type_inference_matches_differently_formatted_numbers(spark, tmp_path):
    data_dir = write_two_party_uploads(
        tmp_path,
        {(1, 1): ["00123,5,TRUE,007,x"], (1, 2): ["123,5.0,true,007,y", ",,,text,"]},
    )
    blocks = upload_index.build_index_inferred_types(spark, data_dir)
    assert to_multiset(blocks.select("pass_id", "block_key", "origins")) == to_multiset(
        [(0, "123_5.0_true", [1, 2])]
    )


def test_size_limit_takes_precedence_over_other_validations(spark, awkward_dir):
    results = uploads.validate_uploads(
        spark, awkward_dir, max_bytes=len(HEADER) + 1
    ).collect()
    assert all(
        (row.verdict == "too_large") == (row.size_bytes > len(HEADER) + 1)
        for row in results
    )


def test_unreadable_uploads_are_quarantined(spark, awkward_dir, tmp_path):
    uploads.read_mixed_format_uploads(spark, awkward_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert to_multiset(store.read("refused_files")) == to_multiset(
        [(3, 2, "csv"), (4, 1, "old.csv.bak")]
    )
    assert to_multiset(store.read("malformed_lines").select("file_name")) == {
        ("a.csv",): 3,
        ("objects.json",): 7,
    }


def test_request_results_are_written_to_separate_directories(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    requests.answer_match_requests(spark, awkward_dir, output_dir)
    single_result = requests.answer_match_requests(
        spark,
        awkward_dir,
        output_dir,
        index_dir=output_dir,
        request_id=-1,
        single_file=True,
    )
    expected = sql_multiset(awkward_dir, requests_sql.ANSWER_MATCH_REQUESTS)
    assert (
        to_multiset(single_result)
        == {row: n for row, n in expected.items() if row[0] == -1}
        != {}
    )

    store = Store(spark, output_dir)
    status_rows = store.read(requests.REQUEST_STATUS).collect()
    assert to_multiset(store.read(saved.MATCHES)) == expected
    assert len(status_rows) == len(read_rows(awkward_dir, "match_requests"))
    assert {row.status for row in status_rows} == {"COMPLETED", "FAILED", "REFUSED"}
    assert {row.request_id for row in status_rows if row.folder} == {
        row[0] for row in expected
    }


def test_missing_index_or_snapshots_fail_only_affected_requests(
    spark, tmp_path, monkeypatch
):
    files = {(i, party): ["a,b,c,d,e"] for i in (1, 2, 3) for party in (1, 2)}
    data_dir = write_two_party_uploads(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    IndexBuilder.from_tables(spark, data_dir, output_dir).run()
    missing_path_pattern = re.compile(
        "/index/.*/linkage_id=2|/snapshots/.*/linkage_id=3"
    )
    monkeypatch.setattr(
        folders, "exists", lambda spark, path: not missing_path_pattern.search(path)
    )
    matches = requests.answer_match_requests(
        spark, data_dir, output_dir, index_dir=output_dir
    )
    assert to_multiset(matches) == {(1, *"abcde"): 2}
    status_df = Store(spark, output_dir).read(requests.REQUEST_STATUS).drop("folder")
    assert sorted(status_df.collect()) == [
        (1, "COMPLETED", None),
        (2, "FAILED", "the linkage has no index"),
        (3, "FAILED", "the linkage has no snapshots"),
    ]


def test_single_file_option_writes_one_file(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    saved.write_matches(
        store,
        spark.range(0, 100, 1, 4).selectExpr("7L AS request_id", "id"),
        single_file=True,
    )
    [(_, folder)] = store.locations(saved.MATCHES)
    assert len(list(Path(folder.removeprefix("file:")).glob("*.parquet"))) == 1


def test_deduplicated_snapshots_exclude_only_flagged_duplicates(
    spark, awkward_dir, tmp_path
):
    duplicate_ids = {
        row.record_id
        for row in cleaning.dedupe_within_party(
            spark, awkward_dir, str(tmp_path)
        ).collect()
    }
    retained_ids = {
        row.id for row in saved.read_records(Store(spark, str(tmp_path))).collect()
    }
    assert (
        retained_ids
        == {row["record_id"] for row in read_rows(awkward_dir, "party_records")}
        - duplicate_ids
    )


def test_experiment_saves_buckets_metrics_and_run_time(spark, awkward_dir, tmp_path):
    metrics = experiments.two_dataset_experiment(
        spark, awkward_dir, str(tmp_path)
    ).first()
    store = Store(spark, str(tmp_path))
    assert store.read("metrics").first() == metrics
    assert store.read("buckets").count() == metrics.n_buckets
    assert store.read("run_time").first().seconds > 0

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from samefolk.llm import queries
from samefolk.llm.__main__ import main
from samefolk.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import (
    near_duplicate_components,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import read_rows

PII_PATTERN = r"@mail|\+1 \(\d{3}\)|\d{16}|\d+(\.\d+){3}"
PII_PATTERN += (
    r"|(?i:password|secret|token|api_?key)\W*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"
)


@pytest.mark.parametrize("job", [*queries.JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", [*queries.JOBS, corpus_pipeline.run])
def test_handles_null_rows(spark, tmp_path, job):
    rows = job(
        spark, write_corpus(tmp_path, **dict.fromkeys(SCHEMAS, [(), (20,)]))
    ).collect()
    expected = {
        queries.packed_pieces: [None, 20],
        queries.secret_report: [None, 20],
        queries.shard_manifest: [None, 20],
        queries.pii_report: [None, 20],
        queries.repeated_passages: [None, 20],
        queries.infill_examples: [None, 20],
        queries.nearest_neighbours: [],
        queries.word_variants: [],
        corpus_pipeline.run: [],
    }
    assert Counter(row[0] for row in rows) == Counter(expected.get(job, [20]))


def test_cli_writes_job_output(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=[(1, "a"), (2, "bc")])
    main(["shard_manifest", "--data", data_dir, "--result", str(tmp_path / "out")])
    assert sorted(pq.read_table(tmp_path / "out")["size"].to_pylist()) == [2, 3]


def test_packing_accepts_file_backed_and_in_memory_inputs(spark, tmp_path):
    rows = [(2, "b"), (1, "a")]
    stored = read_table(spark, write_corpus(tmp_path, documents=rows), "documents")
    cases = [
        (stored, [2, 1]),
        (stored.withColumn("_metadata", lit(0)).repartition(2), [2, 1]),
        (stored.union(stored), [1, 1, 2, 2]),
        (table(spark, rows, "documents"), [1, 2]),
    ]
    for docs, expected_order in cases:
        pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).orderBy(
            "offset"
        )
        assert [piece.doc_id for piece in pieces.collect()] == expected_order


def test_each_stage_applies_its_transformation(spark, small_dir, tmp_path):
    edge_cases = [
        (900, None),
        (901, ""),
        (None, "no id"),
        *[(902, generate_text(0, 20_000))] * 2,
    ]
    docs = read_table(spark, small_dir, "documents")
    docs = with_conflicting_columns(docs.union(table(spark, edge_cases, "documents")))
    columns, stage_rows = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_rows[name] = pq.read_table(tmp_path / name).to_pylist()

    texts = {
        name: {row["doc_id"]: row.get("text") for row in stage_rows[name]}
        for name in stage_rows
    }
    for name in texts:
        texts[name].pop(None, None)
    labels = read_rows(small_dir, "labels")
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in texts["quality"]) for row in labels
    )
    assert (
        confusion_matrix[1, True] >= 30 * confusion_matrix[1, False]
        and confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
    )

    assert set(texts["near_dedup"]) == set(
        near_duplicate_components(texts["quality"]).values()
    )
    assert len(texts["near_dedup"]) < len(texts["quality"])

    pii_doc_ids = {
        i
        for i, text in texts["near_dedup"].items()
        if re.search(PII_PATTERN, text or "")
    }
    assert pii_doc_ids == {
        i for i, text in texts["near_dedup"].items() if text != texts["pii"][i]
    }
    assert pii_doc_ids and not any(
        re.search(PII_PATTERN, text or "") for text in texts["pii"].values()
    )
    assert all(
        row["n_chars"] == len(row["text"]) for row in stage_rows["pii"] if row["text"]
    )

    assert texts["mixing"].items() < texts["pii"].items()
    pieces = sorted(
        stage_rows["packing"], key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    packed_doc_ids = [piece["doc_id"] for piece in pieces if piece["start"] == 0]
    assert packed_doc_ids == [row["doc_id"] for row in stage_rows["mixing"]]
    assert len(packed_doc_ids) > len(set(packed_doc_ids))

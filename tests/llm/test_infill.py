import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, sha2

from samefolk.llm import piece_table, queries, queries_sql
from samefolk.llm.infill import FillInMiddle
from tests.llm.corpus import (
    query_documents,
    plan,
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)


def edge_case_rows():
    rng = random.Random(0)
    texts = [
        None,
        "",
        "a",
        "<P>",
        "x<S>y",
        "<M",
        "😀é\r\n\x00" * 9,
        generate_text(0, 300_000),
    ]
    texts += ["".join(rng.choices("<>PSM😀 ", k=rng.randrange(9))) for _ in range(600)]
    return list(enumerate(texts, start=-3))


def example(doc_id, text, sentinels=("<P>", "<M>", "<S>")):
    text, digest = text or "", hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    hashes = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or any(s in text for s in sentinels)
        or hashes[2] % 100 >= 90
    ):
        return "plain", None, None, text
    start, end = sorted(value % (len(text) + 1) for value in hashes[:2])
    prefix, middle, suffix = (
        s + part
        for s, part in zip(sentinels, (text[:start], text[start:end], text[end:]))
    )
    if hashes[3] % 100 < 20:
        return "spm", start, end - start, suffix + prefix + middle
    return "psm", start, end - start, prefix + suffix + middle


@pytest.mark.parametrize(
    "marks", [("<P>", "<M>", "<S>"), ("«pre»", "😀", "<|suffix|>")]
)
def test_examples_match_reference_and_round_trip(spark, marks):
    rows = [*edge_case_rows(), (None, "no id"), *[(7, "twice")] * 2]
    fim = FillInMiddle(marks)
    examples = fim.transform(table(spark, rows, "documents"))
    actual = examples.select("form", "prefix_chars", "middle_chars", "output").collect()
    assert Counter(map(tuple, actual)) == Counter(example(*row, marks) for row in rows)
    assert any(row.middle_chars == 0 for row in actual)
    restored = fim.restore(examples.select("doc_id", "output", "form")).select(
        "doc_id", "text"
    )
    assert Counter(map(tuple, restored.collect())) == Counter(
        (i, text or "") for i, text in rows
    )


def test_streamed_hashes_match_rendered_text_hashes(spark):
    fim = FillInMiddle()
    examples = fim.transform(table(spark, edge_case_rows(), "documents"))
    hashed = piece_table.with_hashes(
        examples, streamed=(col("pieces"), *fim.buffers("text"))
    )
    assert all(
        a == b for a, b in hashed.select("streamed", sha2("output", 256)).collect()
    )


def test_format_ratios_and_split_points_follow_config(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('text ', 50) AS text")
    examples = FillInMiddle(percent=50, spm_percent=50, seed=2).transform(docs)
    form_counts = dict(examples.groupBy("form").count().collect())
    assert form_counts == pytest.approx(
        {"plain": 2000, "psm": 1000, "spm": 1000}, abs=120
    )
    matching_splits = examples.join(
        FillInMiddle().transform(docs), ["doc_id", "prefix_chars"]
    )
    assert matching_splits.count() < 40


def test_preserves_extra_columns_and_replaces_conflicting_columns(spark):
    docs = with_conflicting_columns(table(spark, [(1, "some text")], "documents"))
    row = (
        FillInMiddle()
        .transform(docs.selectExpr("*", "1 AS Form", "2 AS plan", "3 AS n"))
        .first()
    )
    assert (row.text, row.row, row.plan, row.n) == ("some text", "extra", 2, 9)
    assert (row.form, row.output) == example(1, "some text")[::3]
    assert FillInMiddle().transform(table(spark, [], "documents")).collect() == []


@pytest.mark.parametrize("marks", ["a,a,b", ",a,b", "ab,bc,d", "##,a,b"])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinels"):
        FillInMiddle(tuple(marks.split(",")))


def test_job_matches_reference_sql_without_shuffle(spark, small_dir, tmp_path):
    for data_dir in (small_dir, write_corpus(tmp_path, documents=edge_case_rows())):
        report = queries.infill_examples(spark, data_dir)
        assert sorted(report.collect()) == query_documents(
            data_dir, queries_sql.INFILL_EXAMPLES_SQL
        )
        assert "Exchange" not in plan(report)

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samefolk.llm import frames, queries, queries_sql, substring_dedup
from samefolk.llm.hashing import rebatch_by_key
from samefolk.llm.substring_dedup import find_repeats, remove_repeats
from tests.llm.corpus import (
    query_documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)


def expected_kept_words(texts, window):
    tokenized = [words(text) for text in texts]

    def get_windows(tokens):
        return [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]

    counts = Counter(passage for tokens in tokenized for passage in get_windows(tokens))
    kept_words = []
    for tokens in tokenized:
        starts = [
            i for i, passage in enumerate(get_windows(tokens)) if counts[passage] > 1
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        kept_words.append(
            [word for i, word in enumerate(tokens) if i not in removed_positions]
        )
    return kept_words


def check(spark, texts, window=35):
    cleaned = remove_repeats(table(spark, enumerate(texts), "documents"), window)
    actual = [
        (words(r.text), r.n_words, r.n_removed)
        for r in cleaned.orderBy("doc_id").collect()
    ]
    word_counts = [len(words(text)) for text in texts]
    assert actual == [
        (tokens, n, n - len(tokens))
        for tokens, n in zip(expected_kept_words(texts, window), word_counts)
    ]


def numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def edge_case_texts():
    passage = generate_text(1, 60)
    long_text = generate_text(2, 40_000)
    texts = [
        None,
        "",
        " \t\n",
        "short",
        "short",
        long_text,
        f"{long_text[:9000]} and then {long_text[-700:]}",
    ]
    texts += [
        numbered_words(0, 35),
        numbered_words(0, 35).replace(" ", "\r\n "),
        numbered_words(0, 35).upper(),
    ]
    texts += [
        f"x {numbered_words(100, 134)} y",
        f"z {numbered_words(100, 134)} y2",
        *[generate_text(3, 50)] * 3,
    ]
    texts += [
        "a " * 35,
        "b " * 36,
        "c d " * 18,
        "e f " * 500,
        f"{numbered_words(200, 240)} - " * 2,
    ]
    texts += [
        numbered_words(300, 340),
        numbered_words(300, 340).replace(" w320", "\xa0w320"),
        "é😀 " * 40,
    ]
    texts += [
        f"{generate_text(10 + n, n % 30)} {passage} {generate_text(500 + n, n % 7)}"
        for n in range(120)
    ]
    return texts + [numbered_words(1000 + 7 * n, 1050 + 7 * n) for n in range(12)]


@pytest.mark.parametrize("is_crowded", [False, True])
def test_removed_words_match_brute_force(spark, request, monkeypatch, is_crowded):
    if is_crowded:
        request.getfixturevalue("small_is_hot")
        monkeypatch.setattr(substring_dedup, "SHARD_STRETCHES", 2)
        monkeypatch.setattr(frames, "FILTER_IDS", 0)
    check(spark, edge_case_texts())


@pytest.mark.parametrize("window, n_symbols", [(1, 4000), (5, 6), (14, 2)])
def test_removes_overlapping_repeats_with_small_vocabulary(spark, window, n_symbols):
    rng = random.Random(window)
    lengths = [rng.randrange(80) for _ in range(150)]
    check(
        spark,
        [" ".join(map(str, rng.choices(range(n_symbols), k=n))) for n in lengths],
        window,
    )


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [(1, "Title\n\none two\tthree\n  End"), (None, "one two three"), (3, None)]
    docs = with_conflicting_columns(
        table(spark, [*rows, *[(4, "p q r s")] * 2], "documents")
    )
    docs = docs.selectExpr("*", "1 AS repeats", "2 AS digest", "3 AS n", "4 AS `a.b`")
    cleaned = remove_repeats(docs, window=3)
    assert cleaned.columns == [*docs.columns, "n_words", "n_removed"]
    assert [
        (r.text, r.repeats, r.digest) for r in cleaned.orderBy("doc_id").collect()
    ] == [
        ("", [(0, 3)], 2),
        ("Title\n\nEnd", [(1, 4)], 2),
        (None, [], 2),
        *[("", [(0, 4)], 2)] * 2,
    ]


def test_empty_input_returns_no_rows_and_invalid_window_raises(spark):
    assert remove_repeats(table(spark, [], "documents")).collect() == []
    with pytest.raises(ValueError, match="window"):
        find_repeats(table(spark, [], "documents"), window=0)


def test_handles_skew_from_frequent_passage_and_duplicate_text(spark):
    unique_words_sql = (
        "array_join(transform(sequence(1, 20), i -> id || '_' || i), ' ')"
    )
    text_sql = f"""CASE id % 3 WHEN 0 THEN '{numbered_words(0, 40)}'
        WHEN 1 THEN {unique_words_sql} || ' {numbered_words(100, 150)} end' || id ELSE {unique_words_sql} || ' w0 w1' END"""
    docs = spark.range(30_000).selectExpr("id AS doc_id", f"{text_sql} AS text")
    actual = find_repeats(docs).groupBy("repeats").count().collect()
    assert sorted(actual) == [([], 10_000), ([(0, 40)], 10_000), ([(20, 70)], 10_000)]


def test_repeated_passages_job_matches_reference_sql(spark, small_dir):
    expected = query_documents(small_dir, queries_sql.REPEATED_PASSAGES_SQL)
    assert sorted(queries.repeated_passages(spark, small_dir).collect()) == expected
    assert 0 < sum(row[2] > 0 for row in expected) < len(expected)


@settings(deadline=None)
@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_key_never_splits_groups(keys, batch_rows, n_rows):
    rows = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = [
        t["key"].to_pylist()
        for t in rebatch_by_key(rows.to_batches(batch_rows), "key", n_rows)
    ]
    assert [key for batch in batches for key in batch] == sorted(keys)
    assert all(batches) and sum(len(set(batch)) for batch in batches) == len(set(keys))

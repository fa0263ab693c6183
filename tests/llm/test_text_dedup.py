import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from samefolk.llm import queries, text_dedup
from samefolk.llm.signatures import BitMinHash, shingle_sets
from tests.llm.corpus import (
    near_duplicate_components,
    generate_text,
    shingles,
    table,
    with_conflicting_columns,
)
from tests.support.tables import read_rows


def numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def apply_random_edits(text, n_edits, seed):
    tokens, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


def edge_case_texts():
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    texts = [
        None,
        None,
        "",
        " \t",
        "One two",
        "one\n TWO",
        "one two three",
        "É",
        "é",
        long_text,
    ]
    texts += [
        apply_random_edits(long_text, 50, 0),
        numbered_words(0, 34),
        numbered_words(0, 44),
        numbered_words(100, 133),
    ]
    texts += [numbered_words(100, 144), *[generate_text(3, 40)] * 20]
    texts += [numbered_words(1000 + 8 * n, 1080 + 8 * n) for n in range(25)]
    texts += [
        apply_random_edits(generate_text(4, 120), 1 + n % 5, n) for n in range(60)
    ]
    texts += [f"{passage} {generate_text(100 + n, 6 + n % 20)}" for n in range(80)]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


def expected_rows(texts):
    roots = near_duplicate_components(texts)
    return [
        (i, len(shingles(text)), roots[i], roots[i] == i)
        for i, text in sorted(texts.items())
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aA É\t\n\x00\xa0", max_size=60), min_size=1, max_size=6
    )
)
def test_hashing_preserves_shingle_intersection_sizes(texts):
    texts += ["a" * 8, "a" * 16, "a" * 17, "a" * 8 + "b" * 8, "b" * 8 + "a" * 8]
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()), 5)
    hashed = list(map(set, np.split(hashes, offsets[1:-1])))
    raw = list(map(shingles, texts))
    assert np.diff(offsets).tolist() == list(map(len, raw))
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, raw)
    )
    assert actual == expected


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("shift, similarity", [(10, 0.75), (30, 0.4), (70, 0.0)])
def test_jaccard_estimates_correct_for_random_collisions(
    spark, bits, shift, similarity
):
    minhash = BitMinHash(bits=bits)
    texts = [
        numbered_words(200 * n + s, 200 * n + s + 74)
        for n in range(300)
        for s in (0, shift)
    ]
    signatures, bands = minhash.sketch(*shingle_sets(pa.array(texts), 5))
    pairs = list(zip(signatures[::2], signatures[1::2]))
    estimates = [minhash.estimate(a, b[None])[0] for a, b in pairs]
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.012)
    assert (bands[::2] == bands[1::2]).mean() == pytest.approx(similarity**5, abs=0.012)
    pairs_df = table(spark, pairs, "a array<long>, b array<long>")
    spark_estimates = [
        row[0] for row in pairs_df.select(minhash.estimate_column("a", "b")).collect()
    ]
    assert sorted(spark_estimates) == pytest.approx(sorted(estimates))


@pytest.mark.parametrize("in_small_blocks", [False, True])
def test_components_match_brute_force(spark, request, monkeypatch, in_small_blocks):
    if in_small_blocks:
        request.getfixturevalue("small_is_hot")
        monkeypatch.setattr(text_dedup, "BLOCK_BYTES", 50_000)
    texts = edge_case_texts()
    docs = with_conflicting_columns(table(spark, texts.items(), "documents"))
    assert sorted(
        text_dedup.find_near_duplicate_texts(docs).collect()
    ) == expected_rows(texts)


def test_pruning_hot_buckets_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(text_dedup, "CROWD", 1)
    monkeypatch.setattr(text_dedup, "LEADERS_TRIED", 0)
    texts = edge_case_texts()
    docs = table(spark, [*texts.items(), *list(texts.items())[::7]], "documents")
    assert sorted(
        set(text_dedup.find_near_duplicate_texts(docs).collect())
    ) == expected_rows(texts)


def test_distinguishes_templated_pages_without_all_pairs_comparison(spark, monkeypatch):
    tiled_row_counts = []
    original_remaining_links = text_dedup._remaining_links

    def spy_remaining_links(mixed, *args):
        tiled_row_counts.append(mixed.count())
        return original_remaining_links(mixed, *args)

    monkeypatch.setattr(text_dedup, "_remaining_links", spy_remaining_links)
    # Each page has 100 shared and 8 to 57 unique shingles. A near-duplicate pair has at most
    # 33 unique shingles in total.
    unique_words_sql = (
        "array_join(transform(sequence(1, 57 - id % 50), i -> id || '_' || i), ' ')"
    )
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"'{numbered_words(0, 104)} ' || {unique_words_sql} AS text"
    )
    actual = (
        text_dedup.find_near_duplicate_texts(docs)
        .select("doc_id", "component_id")
        .collect()
    )
    assert dict(actual) == {i: 32 if i % 50 >= 32 else i for i in range(20_000)}
    assert tiled_row_counts[0] < 20_000


def test_text_duplicates_job_matches_brute_force(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(small_dir, "documents")}
    assert sorted(queries.text_duplicates(spark, small_dir).collect()) == expected_rows(
        texts
    )


def test_clusters_skewed_groups_without_all_pairs_comparison(spark):
    text_sql = f"""CASE id % 3 WHEN 0 THEN '{numbered_words(0, 60)}' WHEN 1 THEN '{numbered_words(100, 160)} ' || id
        ELSE 'text number ' || id END"""
    docs = spark.range(90_000).selectExpr("id AS doc_id", f"{text_sql} AS text")
    sizes = text_dedup.find_near_duplicate_texts(docs).groupBy("component_id").count()
    assert sorted(sizes.filter("count > 1").collect()) == [(0, 30_000), (1, 30_000)]


def test_drop_near_duplicates_keeps_one_id_per_component_and_all_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (2, "A b"),
        (3, None),
        (4, None),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(table(spark, rows, "documents"))
    deduplicated = text_dedup.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [0, 1, 1, 3, 4]

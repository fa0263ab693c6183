"""The misspellings in this file are intentional test data."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from samefolk.llm import queries, spelling
from samefolk.llm.spelling import GramDictionary, group_variants, find_spelling_variants
from tests.llm.corpus import table, with_conflicting_columns
from tests.support.tables import read_rows

COUNTS_SCHEMA = "word string, n long"


def expected_rows(counts):
    """Compute expected variants by trying every single-character deletion and wildcard substitution."""
    neighbours = defaultdict(set)
    patterns = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            patterns[word[:i], word[i + 1 :]].add(word)
            if (shorter := word[:i] + word[i + 1 :]) in counts:
                neighbours[word].add(shorter)
                neighbours[shorter].add(word)
    for matches in patterns.values():
        for word in matches:
            neighbours[word] |= matches - {word}

    def find_preferred_form(word):
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        return best if best and counts[best] >= 10 * counts[word] else None

    def find_root(word):
        return (
            find_root(find_preferred_form(word)) if find_preferred_form(word) else word
        )

    return [
        (
            word,
            find_preferred_form(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(find_preferred_form(word)),
        )
        for word, n in sorted(counts.items())
    ]


def dense_vocabulary():
    """Generate word counts over a small alphabet, so most words have several one-edit neighbours."""
    rng = random.Random(0)
    letters = "ab\x02é😀\x00\n\N{REPLACEMENT CHARACTER}"
    weights = [30, 20, 1, 3, 1, 1, 1, 1]
    words = [
        "".join(rng.choices(letters, weights, k=rng.randint(1, 14)))
        for _ in range(4000)
    ]
    words += ["x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499]
    return {word: 10 ** rng.randrange(5) for word in words}


@pytest.mark.parametrize(
    "threshold, block_words", [(3, 8192), (200, 40), (10**6, 8192)]
)
def test_variants_match_brute_force(spark, monkeypatch, threshold, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    counts = dense_vocabulary()
    counts_df = table(spark, counts.items(), COUNTS_SCHEMA).selectExpr(
        "*", "1 AS form", "2 AS tile"
    )
    assert sorted(
        group_variants(counts_df, threshold=threshold).collect()
    ) == expected_rows(counts)


def test_handles_ties_chains_and_invalid_rows(spark):
    chain = [("colour" + "s" * i, 10 ** (5 - i)) for i in range(6)]
    tied = [("grxy", 2), ("grey", 20), ("gray", 12), ("gray", 8), ("gary", 1)]
    invalid = [(None, 5), ("", 5), ("grzy", None), ("gruy", 0)]
    variants = group_variants(table(spark, chain + tied + invalid, COUNTS_SCHEMA))
    actual = {row.word: row[1:] for row in variants.collect()}
    assert len(actual) == 10
    assert actual["coloursssss"] == ("colourssss", "colour", 1, 1, 10)
    assert actual["grxy"] == ("gray", "gray", 2, 2, 20)
    assert actual["grey"] == (None, "grey", 20, 2, None)
    assert actual["gary"] == (None, "gary", 1, 0, None)


def test_tokenizes_whole_words_and_lowercases_only_ascii(spark):
    texts = [
        (1, "ÉCOLIERS 1écoliers, Écoliers\N{KELVIN SIGN} short"),
        (None, "écoliers"),
    ]
    texts += [(2, None), (3, "")]
    variants = find_spelling_variants(
        with_conflicting_columns(table(spark, texts, "documents"))
    )
    assert sorted(variants.select("word", "n", "n_near").collect()) == [
        ("Écoliers", 2, 1),
        ("écoliers", 2, 1),
    ]


def test_empty_input_returns_no_rows_and_invalid_ratio_raises(spark):
    assert find_spelling_variants(table(spark, [], "documents")).collect() == []
    with pytest.raises(ValueError, match="ratio"):
        group_variants(table(spark, [], COUNTS_SCHEMA), ratio=1)


def test_gram_dictionary_is_pruned_by_frequency_and_capped(spark, monkeypatch):
    words = table(
        spark, [("nation", 1), ("ration", 1), ("motion", 1), ("quiz", 1)], COUNTS_SCHEMA
    )
    grams = dict(spelling.find_frequent_grams(words, threshold=2).collect())
    assert (grams["tion"], grams["n"], "ati" in grams, "q" in grams) == (
        3,
        4,
        False,
        False,
    )
    monkeypatch.setattr(spelling, "MAX_DICTIONARY_GRAMS", 40)
    assert 0 < spelling.find_frequent_grams(words, threshold=0).count() <= 40


def test_frequent_letters_produce_longer_grams_and_looser_bounds():
    dictionary = GramDictionary.of(["t", "i", "o", "ti", "io", "tio"])
    words = dictionary.decompose(["rational", "squeezed"], shorter=8)
    assert words.lengths.tolist() == [[1, 1, 1, 4, 3, 2, 1, 1, 1, 1], [1] * 10]
    assert words.most_affected(by_insertion=False).tolist() == [4, 1]
    assert words.most_affected(by_insertion=True).tolist() == [3, 0]


def test_posting_list_merge_prunes_most_pairs_in_a_shard():
    rng = random.Random(1)
    words = sorted(
        {"inter" + "".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)}
    )
    grams = GramDictionary.of([]).decompose(words, 10)
    tiles = np.zeros(len(words), np.uint64)
    n_candidates = sum(
        len(a) for a, _ in spelling.merge_posting_lists(grams, tiles, grams, tiles)
    )
    assert n_candidates < 5 * len(words)


def test_word_variants_job_matches_brute_force(spark, small_dir):
    documents = read_rows(small_dir, "documents")
    texts = [(row["text"] or "").encode().lower().decode() for row in documents]
    counts = Counter(
        word for text in texts for word in re.findall("[a-zÀ-ÿ]{7,}", text)
    )
    expected = expected_rows({word: n for word, n in counts.items() if n > 1})
    assert sorted(queries.word_variants(spark, small_dir).collect()) == expected

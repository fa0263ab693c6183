"""Group spelling variants using a variable-length gram index (Li, Wang and Yang, 2007).

The dictionary holds the grams that are too frequent to be selective. At each position in a word, a
gram is extended until it is no longer in the dictionary, so common letters produce long grams and
rare letters short ones. A single edit only affects the grams that overlap it. The maximum number of
affected grams is a per-word bound: a neighbour (a word at edit distance 1) must contain all the
remaining grams. Merging the word's posting lists yields the candidates that meet this bound, and
only those are verified character by character.

No single edit affects both the first and the last gram of a word. The index is therefore sharded by
word length and by these two grams, and oversized shards are split into tiles.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from samefolk.llm.frames import assign_tiles, spread
from samefolk.llm.hashing import chained, concat_ranges, rebatch_by_key
from samefolk.llm.vectors import as_lists
from samefolk.runtime.frames import evaluate_once
from samefolk.runtime.scratch import materialize, repartition_if_few_files
from samefolk.runtime.skew import lookup_join, shuffle_join

LETTER = r"[A-Za-z\xC0-\xFF]"
MAX_GRAM = 6
# The dictionary is sent to every task, so the frequency threshold is raised to stay within this size.
MAX_DICTIONARY_GRAMS = 200_000
# Approximate number of words per block. Each tile compares two blocks.
BLOCK_WORDS = 8192

_POSTINGS_AT_ONCE = 1 << 20
# Boundary marker that pads both ends of each word. Words containing it are still matched exactly.
_END_MARK = "\x02"


def _code_points(words: list[str], length: int) -> np.ndarray:
    return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length)


@dataclass(frozen=True)
class DecomposedWords:
    """Gram decomposition of equal-length words, padded with boundary markers.

    For each word and position, the arrays hold the code point and the hash and length of the gram
    starting there. The length is 0 if the word ends before the gram is complete. ``last`` is the
    hash of the gram that ends the word.
    """

    letters: np.ndarray
    grams: np.ndarray
    lengths: np.ndarray
    last: np.ndarray

    def most_affected(self, by_insertion: bool) -> np.ndarray:
        """Return the maximum number of grams per word that one substitution or insertion can affect."""
        affected = np.zeros(self.lengths.shape, np.int8)
        for lag in range(by_insertion, self.lengths.max()):
            affected[:, lag:] += self.lengths[:, : -lag or None] > lag
        return affected.max(axis=1)


@dataclass(frozen=True)
class GramDictionary:
    """Sorted hashes of the frequent grams, ending with the maximum uint64 as a sentinel."""

    frequent: np.ndarray

    @classmethod
    def of(cls, grams: list[str]) -> GramDictionary:
        hashes = [np.array([2**64 - 1], np.uint64)]
        for length in set(map(len, grams)):
            letters = _code_points(
                [gram for gram in grams if len(gram) == length], length
            )
            hashes.append(np.ones(len(letters), np.uint64))
            for column in letters.T:
                hashes[-1] = chained(hashes[-1], column)
        return cls(np.sort(np.concatenate(hashes)))

    def decompose(self, words: list[str], shorter: int) -> DecomposedWords:
        """Split equal-length words into grams, for pairs whose shorter word has length ``shorter``.

        Gram length is capped so that a single edit always leaves at least two grams intact.
        """
        max_length = min(MAX_GRAM, (shorter + 1) // 2)
        n_positions = len(words[0]) + 2
        letters = np.full((len(words), n_positions), ord(_END_MARK), np.uint32)
        letters[:, 1:-1] = _code_points(words, n_positions - 2)
        grams = np.zeros(letters.shape, np.uint64)
        lengths = np.zeros(letters.shape, np.int8)
        hashes = np.ones(letters.shape, np.uint64)
        last = np.zeros(len(words), np.uint64)
        for length in range(1, max_length + 1):
            positions = slice(n_positions - length + 1)
            hashes = chained(hashes[:, positions], letters[:, length - 1 :])
            is_complete = np.ones(hashes.shape, bool)
            if length < max_length:
                is_complete = (
                    self.frequent[np.searchsorted(self.frequent, hashes)] != hashes
                )
            is_new = is_complete & (lengths[:, positions] == 0)
            grams[:, positions][is_new], lengths[:, positions][is_new] = (
                hashes[is_new],
                length,
            )
            last = np.where(is_complete[:, -1] & (last == 0), hashes[:, -1], last)
        return DecomposedWords(letters, grams, lengths, last)


def find_frequent_grams(words: DataFrame, threshold: int = 500) -> DataFrame:
    """Return ``gram, frequency`` for grams occurring over ``threshold`` times in distinct ``words``.

    Only the longest gram at each position is counted directly. Prefix frequencies are aggregated
    from those counts.
    """
    n_lengths = MAX_GRAM - 1
    n_positions = words.agg(F.sum(F.length("word") + 2)).first()[0] or 0
    threshold = max(threshold, n_positions * n_lengths // MAX_DICTIONARY_GRAMS)
    padded = concat(lit(_END_MARK), "word", lit(_END_MARK))
    longest_grams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{1,{n_lengths}}}))."))
    gram_counts = (
        words.select(explode(longest_grams).alias("longest")).groupBy("longest").count()
    )
    prefixes = "explode(transform(sequence(1, length(longest)), n -> left(longest, n))) AS gram"
    grams = gram_counts.selectExpr(prefixes, "count").groupBy("gram")
    return grams.agg(F.sum("count").alias("frequency")).filter(
        col("frequency") > threshold
    )


def merge_posting_lists(
    probes: DecomposedWords,
    probe_tiles: np.ndarray,
    indexed: DecomposedWords,
    indexed_tiles: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe, indexed) row indices for same-tile words that share enough grams.

    Indexed words are the same length as the probes or one character longer, in which case their
    grams may be shifted by one position. If a probe allows k missing grams, every candidate appears
    in one of its k + 1 shortest posting lists. Only those lists are scanned, and the remaining
    grams are checked for the resulting candidates only.
    """
    n_positions = probes.grams.shape[1]
    shifts = range(indexed.grams.shape[1] - n_positions + 1)
    shifted_grams = [indexed.grams[:, shift : shift + n_positions] for shift in shifts]

    def compute_posting_keys(grams: np.ndarray, tiles: np.ndarray) -> np.ndarray:
        return chained(grams, tiles[:, None] + np.arange(n_positions, dtype=np.uint64))

    keys = np.hstack(
        [compute_posting_keys(grams, indexed_tiles) for grams in shifted_grams]
    )
    order = np.argsort(keys, axis=None)
    postings = order // keys.shape[1]
    keys = keys.ravel()[order]
    probe_keys = compute_posting_keys(probes.grams, probe_tiles)
    has_gram = probes.lengths > 0
    starts = np.searchsorted(keys, probe_keys)
    sizes = np.searchsorted(keys, probe_keys, "right") - starts

    max_misses = probes.most_affected(by_insertion=len(shifts) > 1)
    ranks = np.where(has_gram, sizes, len(keys) + 1).argsort(axis=1).argsort(axis=1)
    sizes = np.where(ranks <= max_misses[:, None], sizes, 0)
    n_postings = sizes.sum(axis=1)
    batch_ids = (np.cumsum(n_postings) - n_postings) * n_positions // _POSTINGS_AT_ONCE
    for first, end in pairwise(
        np.flatnonzero(np.diff(batch_ids, prepend=-1, append=-1))
    ):
        hits = postings[
            concat_ranges(starts[first:end].ravel(), sizes[first:end].ravel())
        ]
        pairs = np.sort(
            np.repeat(np.arange(first, end), n_postings[first:end]) << 32 | hits
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        probe_idx = pairs >> 32
        indexed_idx = pairs & 0xFFFFFFFF
        probe_grams = probes.grams[probe_idx]
        is_missing = has_gram[probe_idx]
        for grams in shifted_grams:
            is_missing &= probe_grams != grams[indexed_idx]
        is_candidate = is_missing.sum(axis=1) <= max_misses[probe_idx]
        yield probe_idx[is_candidate], indexed_idx[is_candidate]


def _is_one_edit_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Check whether each pair of rows differs by one substitution or one insertion in ``longer``."""
    if shorter.shape == longer.shape:
        return (shorter != longer).sum(axis=1) == 1
    in_common_prefix = np.logical_and.accumulate(shorter == longer[:, :-1], axis=1)
    return (in_common_prefix | (shorter == longer[:, 1:])).all(axis=1)


def _split_by_value(
    rows: pa.Table | pa.RecordBatch, values: pa.Array
) -> Iterator[tuple[int, pa.Table]]:
    for value in pc.unique(values).to_pylist():
        yield value, rows.filter(pc.equal(values, value))


def _assign_end_gram_shards(
    batches: Iterator[pa.RecordBatch], dictionary: GramDictionary
) -> Iterator[pa.RecordBatch]:
    """Assign each word to two shards for its own length and two for words one character shorter."""
    for batch in batches:
        for length, rows in _split_by_value(batch, pc.utf8_length(batch["word"])):
            for shorter in {length, max(length - 1, 1)}:
                words = dictionary.decompose(rows["word"].to_pylist(), shorter)
                end_grams = as_lists(
                    np.column_stack([words.grams[:, 0], words.last]).view(np.int64)
                )
                with_length = rows.append_column(
                    "shorter", pa.repeat(shorter, len(rows))
                )
                yield with_length.append_column("ends", end_grams)


def _find_neighbour_rows(
    probes: pa.Table, indexed: pa.Table, dictionary: GramDictionary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield neighbour row indices. Pairs sharing both end grams count only in the first gram's shard."""
    shorter = probes["shorter"][0].as_py()
    sides = (probes, indexed)
    left, right = (
        dictionary.decompose(rows["word"].to_pylist(), shorter) for rows in sides
    )
    left_tiles, right_tiles = (
        rows["tile"].to_numpy().view(np.uint64) for rows in sides
    )
    in_first_gram_shard = probes["end"].to_numpy() == 0
    for a, b in merge_posting_lists(left, left_tiles, right, right_tiles):
        belongs_to_shard = in_first_gram_shard[a] | (
            left.grams[a, 0] != right.grams[b, 0]
        )
        is_neighbour = belongs_to_shard & _is_one_edit_apart(
            left.letters[a], right.letters[b]
        )
        yield a[is_neighbour], b[is_neighbour]


def _summarize_neighbours(
    probes: pa.Table, indexed: pa.Table, dictionary: GramDictionary
) -> Iterator[pa.RecordBatch]:
    """Emit one row per word with neighbours on the other side. Inputs must be most frequent first."""
    sides = probes, indexed
    n_near = [np.zeros(len(rows), np.int64) for rows in sides]
    best_indices = [
        np.full(len(rows), len(others)) for rows, others in zip(sides, sides[::-1])
    ]
    # A self-joined block already finds each pair in both directions.
    is_one_way = probes["side"].to_numpy() != 0
    for a, b in _find_neighbour_rows(probes, indexed, dictionary):
        for side, (word_idx, other_idx) in enumerate(
            [(a, b), (b[is_one_way[a]], a[is_one_way[a]])]
        ):
            np.add.at(n_near[side], word_idx, 1)
            np.minimum.at(best_indices[side], word_idx, other_idx)
    for rows, others, counts, best_idx in zip(sides, sides[::-1], n_near, best_indices):
        best = others.take(best_idx[counts > 0])
        columns = (
            rows["word"].filter(counts > 0),
            counts[counts > 0],
            best["word"],
            best["n"],
        )
        yield from pa.table(
            list(columns), ["word", "n_near", "other", "other_n"]
        ).to_batches()


def _search_tiles(
    batches: Iterator[pa.RecordBatch], dictionary: GramDictionary
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile", BLOCK_WORDS):
        tiles = tiles.sort_by([("n", "descending"), ("word", "ascending")])
        for _, rows in _split_by_value(tiles, tiles["shorter"]):
            probes = rows.filter(pc.field("side") <= 0)
            indexed = rows.filter(pc.field("side") >= 0)
            for _, length_group in _split_by_value(
                indexed, pc.utf8_length(indexed["word"])
            ):
                group_probes = probes.filter(
                    pc.is_in(probes["tile"], pc.unique(length_group["tile"]))
                )
                if len(group_probes):
                    yield from _summarize_neighbours(
                        group_probes, length_group, dictionary
                    )


def _most_frequent_neighbours(words: DataFrame, threshold: int) -> DataFrame:
    """Return ``word, n_near, best`` for words with neighbours, given distinct, materialized ``word, n``."""
    words, shard_keys = repartition_if_few_files(words), ["shorter", "end", "gram"]
    dictionary = GramDictionary.of(
        [gram for gram, _ in find_frequent_grams(words, threshold).collect()]
    )
    schema = "word string, n long, shorter long, ends array<long>"
    sharded = materialize(
        words.mapInArrow(
            partial(_assign_end_gram_shards, dictionary=dictionary), schema
        )
    )
    sharded = sharded.selectExpr(
        "word", "n", "shorter", "posexplode(ends) AS (end, gram)"
    )

    is_longer = F.length("word") > col("shorter")
    block_counts = sharded.groupBy(*shard_keys).agg(
        ceil(count_if(is_longer) / BLOCK_WORDS).alias("inner_blocks"),
        ceil(count_if(~is_longer) / BLOCK_WORDS).alias("outer_blocks"),
    )
    large_shards = materialize(
        block_counts.filter("greatest(inner_blocks, outer_blocks) > 1")
    )
    sized = lookup_join(sharded, large_shards, shard_keys, "left").fillna(
        1, ["inner_blocks", "outer_blocks"]
    )
    tiles = assign_tiles(sized, shard_keys, "word", is_longer).drop(
        "gram", "inner_blocks", "outer_blocks"
    )
    tiles = spread(tiles, "tile").sortWithinPartitions("shorter", "tile")
    schema = "word string, n_near long, other string, other_n long"
    neighbours = tiles.mapInArrow(partial(_search_tiles, dictionary=dictionary), schema)
    return neighbours.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        expr("min(struct(-other_n, other, other_n)) AS best"),
    )


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of ``min_length`` or more letters, lowercasing A-Z."""
    matches = regexp_extract_all("text", lit(f"{LETTER}{{{min_length:d},}}"), 0)
    lowercased = when(octet_length("run") == F.length("run"), lower("run"))
    lowercased = lowercased.otherwise(
        translate("run", string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = docs.select("doc_id", explode(matches).alias("run"))
    return tokens.select("doc_id", evaluate_once(lowercased).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return ``word, n`` for words that meet ``min_length`` and ``min_count``. Nulls are ignored."""
    long_words = occurrences.filter(F.length("word") >= min_length)
    counts = long_words.groupBy("word").agg(count("*").alias("n"))
    return counts.filter(col("n") >= min_count)


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Return ``word, root`` for words with a form. Pointer jumping doubles the hops per iteration."""
    roots = variants.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined = shuffle_join(roots, roots.toDF("root", "further"), ["root"], "left")
        joined = materialize(joined)
        roots = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return roots


def group_variants(
    counts: DataFrame, ratio: float = 10, threshold: int = 500
) -> DataFrame:
    """Map each ``word`` with frequency ``n`` to its canonical spelling.

    Returns ``word, form, root, n, n_near, form_n``. Two words are neighbours if they differ by one
    inserted, deleted or substituted code point. A word's ``form`` is its most frequent neighbour,
    provided that neighbour is at least ``ratio`` times as frequent; ties are broken by code point
    order. Its ``root`` is the end of the chain of forms, which may be the word itself.
    ``threshold`` is passed to ``find_frequent_grams`` and affects performance only.

    Counts for duplicate words are summed. Rows with a null or empty word, or a count that is null
    or below 1, are dropped. Words are never truncated. Other columns are ignored, and empty input
    produces empty output.
    """
    if not ratio > 1:
        raise ValueError(
            f"the ratio must be above 1, or forms could lead in circles, not {ratio}"
        )
    words = counts.filter("word != '' AND n >= 1").groupBy("word")
    words = materialize(words.agg(expr("bigint(sum(n)) AS n")))
    best_neighbours = _most_frequent_neighbours(words, threshold)
    has_form = col("best.other_n") >= col("n") * ratio
    variants = words.join(best_neighbours.hint("merge"), "word", "left").select(
        "word",
        when(has_form, col("best.other")).alias("form"),
        "n",
        expr("coalesce(n_near, 0) AS n_near"),
        when(has_form, col("best.other_n")).alias("form_n"),
    )
    variants = materialize(variants)
    return variants.join(
        _resolve_roots(variants).hint("merge"), "word", "left"
    ).selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_spelling_variants(
    docs: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Run ``group_variants`` on the words extracted from all full texts. Null texts are ignored."""
    return group_variants(
        count_words(extract_words(docs, min_length), min_length, min_count)
    )

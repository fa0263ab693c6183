"""Find and remove repeated passages using sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. Its *anchor* (minimizer) is the smallest hash of
its word n-grams, so identical windows have the same anchor. Adjacent windows usually share an
anchor and are grouped into a *segment* (the ``stretches`` column). The anchor routes a segment to
an automaton, so each shard only scans text it could match, and the total work is independent of
the number of shards:

1. Split all texts into segments. A segment with a unique anchor contains no repeated window.
2. Deduplicate the remaining segments and partition them into shards by anchor.
3. In each shard, verify which windows repeat, merge those that always co-occur into passages,
   compile the passages into a word-level automaton, and scan the shard's segments with it.
4. Join the matches back to their source texts and merge them into spans.

An n-gram shared by many texts becomes a hot key, anchoring too many segments for one shard. Those
segments get a second pass as standalone texts, with each full window as its own anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    first,
    monotonically_increasing_id,
    struct,
    when,
)

from samefolk.llm.frames import prefilter_by_ids, spread, left_join_with_prefilter
from samefolk.llm.hashing import (
    WHITESPACE,
    chained,
    concat_ranges,
    slice_batches,
    sliding_reduce,
    token_hashes,
    rebatch_by_key,
)
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join

# Longer n-grams repeat less often by chance, but produce more and shorter segments.
ANCHOR_WORDS = 12
# Target number of distinct segments per automaton. A single anchor can add up to this many more.
SHARD_STRETCHES = 256

_CUT_AT_ONCE = 4096
_IN_WORD = bytes(byte not in WHITESPACE for byte in range(256))
_DIGEST = "unhex(left(sha2(text, 256), 32)) AS digest"
_STRETCHES = (
    "array<struct<anchor: long, start: int, n_words: int, is_periodic: boolean>>"
)
# Words are encoded as code points for the automaton, starting here to avoid the surrogate range.
_FIRST_SYMBOL = 0x10000


def _compute_anchor_segments(
    texts: pa.Array, window: int, anchor_words: int
) -> pa.ListArray:
    """Return each text's segments. ``is_periodic`` marks those that contain their anchor repeatedly."""
    words, offsets = token_hashes(texts, _IN_WORD)
    ngrams = sliding_reduce(words, anchor_words)
    ngrams_per_window = window - anchor_words + 1
    n_windows = np.maximum(np.diff(offsets) - window + 1, 0)
    positions = concat_ranges(offsets[:-1], n_windows)
    text_ids = np.repeat(np.arange(len(texts)), n_windows)
    anchors = sliding_reduce(ngrams, ngrams_per_window, np.minimum)[positions]

    indices = np.arange(len(positions))
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (text_ids[1:] != text_ids[:-1])
    starts = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * is_run_start)) % ngrams_per_window
        == 0
    )
    n_ngrams = np.diff(starts, append=len(positions)) + ngrams_per_window - 1
    anchors = anchors[starts]
    positions = positions[starts]
    text_ids = text_ids[starts]
    segment_ids = np.repeat(np.arange(len(starts)), n_ngrams)
    is_anchor = ngrams[concat_ranges(positions, n_ngrams)] == anchors[segment_ids]

    fields = {
        "anchor": anchors.view(np.int64),
        "start": (positions - offsets[text_ids]).astype(np.int32),
        "n_words": (n_ngrams + anchor_words - 1).astype(np.int32),
        "is_periodic": np.bincount(segment_ids[is_anchor], minlength=len(starts)) > 1,
    }
    list_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(fields).to_struct_array()
    )


def _append_anchor_segments(
    batches: Iterator[pa.RecordBatch], **sizes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        segments = _compute_anchor_segments(batch["text"], **sizes)
        yield batch.drop_columns("text").append_column("stretches", segments)


def _explode_anchor_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per segment, with its words joined by single spaces."""

    def extract_segments(batch: pa.RecordBatch) -> Iterator[tuple]:
        segments = zip(
            *(field.to_pylist() for field in batch["stretches"].flatten().flatten())
        )
        columns = batch["digest"], batch["n"], batch["text"].cast(pa.large_binary())
        counts = pc.list_value_length(batch["stretches"])
        for digest, n, text, count in zip(*(c.to_pylist() for c in (*columns, counts))):
            words = text.split()
            for start, n_words, anchor in islice(segments, count):
                yield digest, start, anchor, b" ".join(
                    words[start : start + n_words]
                ), n

    rows = (
        row
        for batch in slice_batches(batches, "text")
        for row in extract_segments(batch)
    )
    while chunk := list(islice(rows, _CUT_AT_ONCE)):
        columns = [pa.array(column) for column in zip(*chunk)]
        yield pa.record_batch(columns, ["owner", "offset", "anchor", "text", "n"])


def _totals(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the weights by key and return each element's group total."""
    group_ids = np.unique(keys, return_inverse=True)[1]
    return np.bincount(group_ids, weights)[group_ids]


def find_repeated_passages(
    words: np.ndarray, offsets: np.ndarray, n_copies: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Return one occurrence of each repeated passage, as a range in the integer-encoded ``words``.

    Two adjacent windows belong to the same passage if they only ever occur together. Every
    occurrence of a repeated window is therefore part of an occurrence of its entire passage.
    """
    n_windows = np.diff(offsets) - window + 1
    positions = concat_ranges(offsets[:-1], n_windows)
    text_ids = np.repeat(np.arange(len(n_copies)), n_windows)
    hashes = sliding_reduce(words.astype(np.uint64), window)[positions]
    weights = n_copies[text_ids]
    window_counts = _totals(hashes, weights)
    has_next = text_ids[1:] == text_ids[:-1]
    pair_counts = _totals(chained(hashes[:-1], hashes[1:]), weights[1:] * has_next)
    merges_with_next = (
        has_next
        & (pair_counts == window_counts[:-1])
        & (pair_counts == window_counts[1:])
    )
    first_idx = np.flatnonzero(np.r_[True, ~merges_with_next] & (window_counts > 1))
    last_idx = np.flatnonzero(np.r_[~merges_with_next, True] & (window_counts > 1))
    distinct = np.unique(hashes[first_idx], return_index=True)[1]
    return list(
        zip(
            positions[first_idx[distinct]].tolist(),
            (positions[last_idx[distinct]] + window).tolist(),
        )
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield every occurrence of a repeated passage. Input segments must be sorted by anchor."""
    for shard in rebatch_by_key(batches, "anchor", SHARD_STRETCHES):
        tokens = pc.split_pattern(shard["text"].combine_chunks(), b" ")
        words = tokens.flatten().dictionary_encode().indices.to_numpy() + _FIRST_SYMBOL
        symbols = words.astype("<u4").tobytes().decode("utf-32-le")
        offsets = tokens.offsets.to_numpy()

        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for start, end in find_repeated_passages(
            words, offsets, shard["n"].to_numpy(), window
        ):
            automaton.add_word(symbols[start:end])
        if not len(automaton):
            continue
        automaton.make_automaton()
        matches = [
            (row, last + 1 - length, last + 1)
            for row in range(len(shard))
            for last, length in automaton.iter(symbols[offsets[row] : offsets[row + 1]])
        ]
        rows, starts, ends = np.array(matches).T
        digests = shard["digest"].take(rows).combine_chunks()
        yield pa.record_batch([digests, starts, ends], ["digest", "start", "end"])


def _filter_repeated_anchors(texts: DataFrame) -> DataFrame:
    """Filter the ``stretches`` of numbered texts to repeated anchors, dropping texts left with none.

    The aggregation that counts anchors also gives the position of each unique one. Only those
    positions are joined back, so rows with a hot anchor are aggregated map-side and never shuffled
    into a single task.
    """
    segments = texts.selectExpr(
        "number", "n", "posexplode(stretches) AS (place, stretch)"
    )
    anchor_counts = segments.groupBy("stretch.anchor").agg(
        expr("sum(if(stretch.is_periodic, 2, n)) AS total"),
        F.min("number").alias("number"),
        F.min("place").alias("place"),
    )
    singletons = (
        anchor_counts.filter("total = 1")
        .select("number", "place")
        .repartition("number")
    )
    singletons = singletons.groupBy("number").agg(collect_list("place").alias("lone"))
    joined = texts.join(singletons.hint("merge"), "number", "left")
    repeated_indices = (
        "array_except(sequence(0, size(stretches) - 1), coalesce(lone, array()))"
    )
    fields = ", ".join(
        f"stretches[i].{name} AS {name}" for name in ("start", "n_words", "anchor")
    )
    return joined.filter("lone IS NULL OR size(lone) < size(stretches)").selectExpr(
        "digest",
        "n",
        f"transform({repeated_indices}, i -> struct({fields})) AS stretches",
    )


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return segments with a repeated anchor, with their source digest (``owner``) and ``offset``."""
    append_segments = partial(
        _append_anchor_segments, window=window, anchor_words=anchor_words
    )
    segmented = texts.mapInArrow(
        append_segments, f"digest binary, n long, stretches {_STRETCHES}"
    )
    distinct = segmented.filter("size(stretches) > 0").groupBy("digest")
    distinct = distinct.agg(
        F.sum("n").alias("n"), first("stretches").alias("stretches")
    )
    distinct = materialize(distinct.withColumn("number", monotonically_increasing_id()))
    candidates = materialize(_filter_repeated_anchors(distinct))

    source_texts = prefilter_by_ids(
        texts.drop("n"), candidates, "xxhash64(digest)"
    ).dropDuplicates(["digest"])
    schema = "owner binary, offset long, anchor long, text binary, n long"
    segments = source_texts.join(candidates.hint("merge"), "digest").mapInArrow(
        _explode_anchor_segments, schema
    )
    return materialize(segments.selectExpr("*", _DIGEST))


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each digest."""
    window_spec = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", when(col("start") <= prev_max_end, 0).otherwise(1)
    )
    groups = flagged.withColumn("part", F.sum("opens").over(window_spec)).groupBy(
        "digest", "part"
    )
    return groups.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "part"
    )


def _find_repeated_spans(texts: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return ``digest, start, end`` for repeats in ``digest, n, text``, counting each row n times."""
    candidates = _find_candidate_segments(texts, window, anchor_words)
    segments = candidates.groupBy("anchor", "text").agg(F.sum("n").alias("n"))
    anchor_counts = (
        candidates.select("anchor", "digest").distinct().groupBy("anchor").count()
    )
    hot_anchors = materialize(
        anchor_counts.filter(f"count > {SHARD_STRETCHES}").select("anchor")
    )

    def find_matches(df: DataFrame) -> DataFrame:
        shards = (
            spread(df, "anchor").sortWithinPartitions("anchor").selectExpr("*", _DIGEST)
        )
        schema = "digest binary, start long, end long"
        return shards.mapInArrow(partial(_search_shards, window=window), schema)

    if anchor_words == window or hot_anchors.isEmpty():
        matches = find_matches(segments)
    else:
        hot_segments = lookup_join(segments, hot_anchors, ["anchor"], "left_semi")
        hot_segments = materialize(
            spread(hot_segments.selectExpr(_DIGEST, "n", "text"), "digest")
        )
        matches = find_matches(
            lookup_join(segments, hot_anchors, ["anchor"], "left_anti")
        )
        matches = matches.union(_find_repeated_spans(hot_segments, window, window))
    spans = lookup_join(
        candidates.select("owner", "offset", "digest"), _merged(matches), ["digest"]
    )
    absolute_bounds = "offset + start AS start", "offset + end AS end"
    return _merged(spans.selectExpr("owner AS digest", *absolute_bounds))


def find_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Add a ``repeats`` column with the sorted, disjoint word spans covered by repeated windows.

    Texts are split on ASCII whitespace, and words are compared without normalization. Each span has
    a ``start`` and an exclusive ``end``, as zero-based word offsets. A window of ``window`` words is
    repeated if the same sequence starts at any other position, in the same text or another. Every
    occurrence is marked, including the first, so no tie-breaking is needed.

    Null texts and texts shorter than the window have no repeats. Texts are never truncated. IDs are
    ignored: each row is a document, so duplicate rows count as repeats. Empty input produces empty
    output. Other columns are preserved, but an existing ``repeats`` column is overwritten.
    """
    if not 1 <= window <= 500:
        raise ValueError(f"a window must have from 1 to 500 words, not {window}")
    texts = docs.filter("text IS NOT NULL").selectExpr(_DIGEST, "1L AS n", "text")
    spans = _find_repeated_spans(
        texts, window, min(ANCHOR_WORDS, (window + 1) // 2)
    ).groupBy("digest")
    spans = materialize(
        spans.agg(expr("sort_array(collect_list(struct(start, end))) AS spans"))
    )
    rows = left_join_with_prefilter(
        docs.selectExpr(_DIGEST, "struct(*) AS row"), spans, "digest"
    )
    annotated_row = col("row").withField("repeats", expr("coalesce(spans, array())"))
    return rows.select(annotated_row.alias("row")).select("row.*")


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    def clean_text(text: bytes | None, spans: list[dict]) -> tuple[bytes | None, int]:
        in_word = np.frombuffer(b"\0%b\0" % (text or b"").translate(_IN_WORD), bool)
        is_word_start = in_word[1:] > in_word[:-1]
        if spans:
            starts = np.append(np.flatnonzero(is_word_start), len(text))
            bounds = [
                0,
                *(starts[span[key]] for span in spans for key in ("start", "end")),
                None,
            ]
            text = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        return text, np.count_nonzero(is_word_start)

    rows = zip(texts.cast(pa.large_binary()), repeats)
    results = [clean_text(text.as_py(), spans.as_py()) for text, spans in rows]
    return pa.array(
        results, pa.struct([("text", pa.string()), ("n_words", pa.int64())])
    )


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove the spans found by ``find_repeats``, and their trailing whitespace, from ``text``.

    The remaining text keeps its formatting, and nulls stay null. Repeats are detected on the input
    only; the output is not rechecked. Adds ``repeats``, ``n_words`` and ``n_removed``, overwriting
    any existing columns with those names.
    """
    remove_spans_udf = arrow_udf(
        lambda *columns: _remove_spans(*columns), "text string, n_words long"
    )
    annotated = find_repeats(docs, window)
    rows = annotated.select(
        struct("*").alias("row"), remove_spans_udf("text", "repeats").alias("kept")
    )
    cleaned_row = (
        col("row")
        .withField("text", col("kept.text"))
        .withField("n_words", col("kept.n_words"))
        .withField(
            "n_removed",
            expr("aggregate(row.repeats, 0L, (n, s) -> n + s.end - s.start)"),
        )
    )
    return rows.select(cleaned_row.alias("row")).select("row.*")

"""Quality filtering by importance resampling (Xie et al., 2023).

Two generative models over hashed unigrams and bigrams are fitted, one on the target text and one on
the raw corpus. A document's importance weight is its likelihood ratio under the two, normalized to
a standard length to remove length bias. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from samefolk.llm.frames import anti_join_with_prefilter, with_running_total
from samefolk.llm.hashing import (
    GOLDEN_GAMMA,
    WHITESPACE,
    mix64,
    slice_batches,
    token_hashes,
)
from samefolk.runtime.scratch import materialize, run_concurrently

N_BUCKETS = 1 << 16
STANDARD_TOKENS = 128
# The count vector is split into this many parts, so that they can be summed in parallel.
_N_PARTS = 64
_BYTE_CLASSES = bytes(
    0 if byte in WHITESPACE else 1 if byte in string.punctuation.encode() else 2
    for byte in range(256)
)


def ngram_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each token and the bigram it ends, and each text's token offsets.

    Tokens are case-sensitive words and runs of punctuation. A token equal to the previous one is
    replaced by a sentinel, so that the models detect repetition regardless of the repeated word.
    """
    tokens, offsets = token_hashes(texts, _BYTE_CLASSES)
    text_starts = offsets[:-1][np.diff(offsets) > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[text_starts] = 0
        return shifted

    tokens[tokens == lag(tokens)] = GOLDEN_GAMMA
    ngrams = np.stack([tokens, mix64(lag(tokens) * GOLDEN_GAMMA + tokens)])
    return ((ngrams >> 32) * n_buckets >> 32).view(np.int64), offsets


def _split_counts(counts: np.ndarray) -> pa.RecordBatch:
    parts = [part for part in range(_N_PARTS) if counts[part::_N_PARTS].any()]
    values = pa.array([counts[part::_N_PARTS].tobytes() for part in parts], pa.binary())
    return pa.record_batch({"part": pa.array(parts, pa.int32()), "counts": values})


def _assemble_counts(rows: Iterator[dict], n_buckets: int) -> np.ndarray:
    counts = np.zeros(n_buckets, np.int64)
    for row in rows:
        counts[row["part"] :: _N_PARTS] += np.frombuffer(row["counts"], np.int64)
    return counts


def count_ngrams(docs: DataFrame, n_buckets: int = N_BUCKETS) -> np.ndarray:
    """Count the n-grams per hash bucket across all texts. The result has a fixed size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in slice_batches(batches, "text"):
            buckets, _ = ngram_buckets(batch["text"], n_buckets)
            counts += np.bincount(buckets.ravel(), minlength=n_buckets)
        yield _split_counts(counts)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "counts")
            for row in batch.to_pylist()
        )
        yield _split_counts(_assemble_counts(rows, n_buckets))

    schema = "part int, counts binary"
    partial_counts = docs.select("text").mapInArrow(count_partition, schema)
    return _assemble_counts(
        partial_counts.repartition("part").mapInArrow(merge_counts, schema).collect(),
        n_buckets,
    )


def fit_log_ratios(
    raw_docs: DataFrame,
    target_docs: DataFrame,
    n_buckets: int = N_BUCKETS,
    smoothing: float = 10.0,
) -> np.ndarray:
    """Return each bucket's log probability ratio of ``target_docs`` to ``raw_docs``.

    ``smoothing`` is added to both the observed target count and the count expected under the raw
    model. This down-weights rare n-grams, and an empty target yields all zeros.
    """
    count_jobs = [
        partial(count_ngrams, docs, n_buckets) for docs in (raw_docs, target_docs)
    ]
    raw_counts, target_counts = run_concurrently(raw_docs.sparkSession, *count_jobs)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + smoothing) / (expected_counts + smoothing))


def _compute_log_weights(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    log_ratios = model.value
    for batch in slice_batches(batches, "text"):
        buckets, offsets = ngram_buckets(batch["text"], len(log_ratios))
        n_tokens = np.diff(offsets)
        totals = np.zeros(len(batch))
        token_scores = log_ratios[buckets].sum(axis=0)
        totals[n_tokens > 0] = np.add.reduceat(token_scores, offsets[:-1][n_tokens > 0])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": n_tokens, "total": totals}
        )


def importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``doc_id, n_tokens, log_weight`` for each document. See ``resample_documents``."""
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    schema = "doc_id long, n_tokens long, total double"
    row_weights = texts.mapInArrow(partial(_compute_log_weights, model=model), schema)
    return row_weights.groupBy("doc_id").agg(
        expr("sum(n_tokens) AS n_tokens"),
        expr(
            f"sum(total) * {STANDARD_TOKENS} / greatest(sum(n_tokens), 1) AS log_weight"
        ),
    )


def gumbel_top_k(
    weights: DataFrame, k: int, seed: int = 0, temperature: float = 1.0
) -> DataFrame:
    """Add ``gumbel_key``, ``draw`` (0-based rank by descending key) and ``kept`` (in the top ``k``).

    Log weights are divided by ``temperature``, so higher values make sampling more uniform. The
    noise is a hash of ``doc_id`` and ``seed``, so it is deterministic across reruns and task retries.
    """
    if not temperature > 0:
        raise ValueError(f"the temperature must be above 0, not {temperature}")
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    gumbel_key = col("log_weight") / temperature - log(-log(uniform))
    keyed = weights.withColumn("gumbel_key", gumbel_key)
    ranked = with_running_total(keyed, "draw", lit(1), [desc("gumbel_key"), "doc_id"])
    return ranked.withColumn("kept", col("draw") < k)


def resample_documents(
    docs: DataFrame,
    target_docs: DataFrame,
    k: int | None = None,
    min_ratio: float = 0.5,
    n_buckets: int = N_BUCKETS,
    seed: int = 0,
    share: float | None = None,
    temperature: float = 1.0,
) -> DataFrame:
    """Sample ``k`` documents, or a fraction ``share``, to match the distribution of ``target_docs``.

    Returns ``doc_id, n_tokens, log_weight, gumbel_key, draw, kept`` for every document. ``k``
    defaults to the number of documents whose average token is at least ``min_ratio`` times as likely
    under the target model as under the raw model, so nothing is dropped from a clean corpus. Both
    models are fitted on all rows, without truncating texts.

    A null or empty text has log weight 0, as does every text if ``target_docs`` is empty. Rows with
    a null id contribute to the raw model but are not returned. Rows with the same id are aggregated
    into one document. Ties on the key are broken by id. Other columns are ignored, and empty input
    produces empty output.
    """
    weights = materialize(
        importance_weights(docs, fit_log_ratios(docs, target_docs, n_buckets))
    )
    if k is None and share is not None:
        k = round(share * weights.count())
    elif k is None:
        k = weights.filter(
            col("log_weight") >= STANDARD_TOKENS * math.log(min_ratio)
        ).count()
    return gumbel_top_k(weights, k, seed, temperature)


def select_high_quality_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int = 1_000_000
) -> DataFrame:
    """Return the documents labelled with ``quality`` 1, for fitting the target model.

    At most ``max_documents`` such labels are sampled by hash, so that their ids can be broadcast
    and no text is shuffled.
    """
    high_quality_ids = labels.filter("quality = 1").select("doc_id")
    sampled_ids = high_quality_ids.orderBy(xxhash64("doc_id")).limit(max_documents)
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def filter_by_resampling(
    docs: DataFrame, target_docs: DataFrame, **kwargs
) -> DataFrame:
    """Drop the rows that ``resample_documents`` rejects and return the rest unchanged."""
    rejected_ids = (
        resample_documents(docs, target_docs, **kwargs)
        .filter("NOT kept")
        .select("doc_id")
    )
    return anti_join_with_prefilter(docs, materialize(rejected_ids), ["doc_id"])

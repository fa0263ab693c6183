"""Approximate maximum inner product search with a permutation index (Amato and Savino, 2008).

Each vector is represented by an ordered list of its nearest pivots. The index is partitioned into
segments of bounded size, each with an inverted index from pivots to the vectors that list them. A
query reads the posting lists of its own pivots, ranks the segment by the Spearman footrule distance
between pivot lists, and computes exact inner products for the top-ranked fraction only.

Pivots capture direction but not magnitude, so each segment holds vectors of similar norm. Within a
norm bucket, vectors are clustered by their *lead* (nearest) pivot, and a query probes only segments
with a lead among its first ``reach`` pivots. The reach and the fraction to rerank are calibrated
against brute-force search to meet the target recall. Unclustered data requires probing all segments.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, percentile, size, xxhash64

from samefolk.llm.frames import spread, with_running_total
from samefolk.llm.vectors import (
    IS_VALID_EMBEDDING,
    as_lists,
    as_matrix,
    l2_normalize,
    deduplicate_by_id,
)
from samefolk.operators.kernels import apply_arrow_kernel
from samefolk.runtime.frames import union_all
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import top_n_per_group, lookup_join
from samefolk.sources.store import Store

# Maximum queries per task, and the minimum that justifies the overhead of a separate task.
MAX_BLOCK_QUERIES = 8192
MIN_BLOCK_QUERIES = 32
MAX_PIVOTS = 2**15 - 1

_ROWS_AT_ONCE = 1024
_FOUND = "query_id long, vec_id long, score double, depth double, reach long"
# Norm bucket: the L2 norms of vectors in the same bucket differ by less than 20%.
_LENGTH_CLASS = (
    "round(2 * log2(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)))"
)

log = logging.getLogger(__name__)


def _nearest_pivots(
    embeddings: pa.Array, pivots: np.ndarray, n_listed: int
) -> pa.Array:
    pivot_lists = np.empty((len(embeddings), n_listed), np.int16)
    for start in range(0, len(embeddings), _ROWS_AT_ONCE):
        rows = slice(start, start + _ROWS_AT_ONCE)
        distances = -l2_normalize(as_matrix(embeddings[rows])) @ pivots.T
        # Quantize so that floating-point error, which varies with batch position, can't break ties.
        keys = np.rint(distances * 2**24).astype(np.int64) * len(pivots) + np.arange(
            len(pivots)
        )
        pivot_lists[rows] = np.sort(
            np.partition(keys, n_listed - 1)[:, :n_listed]
        ) % len(pivots)
    return as_lists(pivot_lists)


class IndexSegment:
    """An in-memory index segment: vectors sorted by id, with a posting list for each pivot."""

    def __init__(self, rows: pa.Table, n_pivots: int) -> None:
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = as_matrix(rows["embedding"]).astype(np.float64)
        pivot_lists = as_matrix(rows["pivots"])
        self._is_lead = np.bincount(pivot_lists[:, 0], minlength=n_pivots) > 0
        postings = np.argsort(pivot_lists.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(pivot_lists.ravel(), minlength=n_pivots))
        self._holders = np.split(postings // pivot_lists.shape[1], ends)
        self._places = np.split(
            (postings % pivot_lists.shape[1]).astype(np.int16), ends
        )

    def reach(self, pivots: np.ndarray) -> int:
        """Return the 1-based rank of the first query pivot that is a lead here, or n + 1 if none is."""
        return int(np.append(self._is_lead[pivots], True).argmax()) + 1

    def footrule(self, pivots: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to the query: the sum of pivot rank differences.

        A pivot missing from a list of n has rank n. Disjoint lists are n (n + 1) apart, and a shared
        pivot at ranks p and q subtracts 2 (n - max(p, q)), so only the query's posting lists are read.
        """
        n = len(pivots)
        row_indices = np.concatenate([self._holders[pivot] for pivot in pivots])
        max_ranks = np.concatenate(
            [np.maximum(self._places[p], q) for q, p in enumerate(pivots)]
        )
        return n * (n + 1) - 2 * np.bincount(row_indices, n - max_ranks, len(self.ids))

    def best(
        self, rows: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of the ascending ``rows`` by inner product, with their scores."""
        scores = (self.vectors[rows] * query).sum(axis=1)
        order = np.argsort(-scores, kind="stable")[:k]
        return rows[order], scores[order]


def _search_tile(
    rows: pa.Table,
    queries: pa.Table,
    n_pivots: int,
    k: int,
    share: float,
    skip_own: bool,
) -> pa.Table:
    """Return each query's top k in one segment. ``depth`` is the fraction ranked ahead by footrule."""
    results = [
        [np.empty(0, dtype) for dtype in (np.int64, np.int64, float, float, np.int64)]
    ]
    if len(rows) and len(queries):
        segment = IndexSegment(rows, n_pivots)
        cutoff = min(max(math.ceil(share * len(rows)), k), len(rows) - 1)
        pivot_lists = as_matrix(queries["pivots"])
        vectors = as_matrix(queries["embedding"])
        for query_id, pivots, vector in zip(
            queries["vec_id"].to_numpy(), pivot_lists, vectors
        ):
            distances = segment.footrule(pivots)
            ranked = np.sort(distances)
            is_candidate = (distances <= ranked[cutoff]) & ~(
                skip_own & (segment.ids == query_id)
            )
            top_k, scores = segment.best(np.flatnonzero(is_candidate), vector, k)
            depths = np.searchsorted(ranked, distances[top_k]) / len(rows)
            query_ids, reach = (
                np.full(len(top_k), n) for n in (query_id, segment.reach(pivots))
            )
            results.append((query_ids, segment.ids[top_k], scores, depths, reach))
    names = ["query_id", "vec_id", "score", "depth", "reach"]
    return pa.table([np.concatenate(column) for column in zip(*results)], names)


def _calibrate(ground_truth: DataFrame, recall: float) -> tuple[int, float]:
    """Return the reach and the rerank fraction needed to achieve the target ``recall``.

    Segment pruning may use up to half of the miss budget; the footrule cutoff gets the remainder.
    """
    reach_quantile = expr(
        f"percentile_disc({(1 + recall) / 2}D) WITHIN GROUP (ORDER BY reach)"
    )
    reach = int(ground_truth.agg(reach_quantile).first()[0] or MAX_PIVOTS + 1)
    depth_quantile = percentile(expr(f"if(reach > {reach}, 1D, depth)"), recall)
    return reach, ground_truth.agg(depth_quantile).first()[0] or 0.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return deduplicate_by_id(
        vectors.select("vec_id", "embedding").filter(IS_VALID_EMBEDDING), "embedding"
    )


def _with_pivots(rows: DataFrame, pivots: np.ndarray, n_listed: int) -> DataFrame:
    kernel = partial(_nearest_pivots, pivots=pivots, n_listed=n_listed)
    return rows.withColumn(
        "pivots", apply_arrow_kernel(kernel, "embedding", "array<short>")
    )


@dataclass(frozen=True)
class PermutationIndex:
    """Index of valid vectors of one dimension. ``rows`` has ``segment, vec_id, embedding, pivots``."""

    rows: DataFrame
    pivots: np.ndarray
    n_listed: int
    n_segments: int

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.98,
        calibration_queries: int = 128,
        skip_own: bool = True,
    ) -> DataFrame:
        """Find the approximate top ``k`` by inner product for each ``vec_id, embedding`` query.

        Returns ``query_id, rank, vec_id, score``. Ranks start at 1, ties go to the smaller id, and
        scores are exact in double precision. If there are fewer than ``k`` candidates, all are
        returned. ``skip_own`` excludes the vector with the query's own id. Queries are filtered and
        deduplicated by the same rules that ``build_index`` applies to vectors.

        Up to ``calibration_queries`` queries are first run by brute force to calibrate which segments
        to probe, and what fraction of each to rerank, to achieve the target ``recall``. A query with
        fewer than ``k`` results falls back to probing all segments.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and recall above 0 and at most 1")
        queries = _filter_valid_vectors(queries).filter(
            size("embedding") == self.pivots.shape[1]
        )
        queries = materialize(_with_pivots(queries, self.pivots, self.n_listed))
        search_fn = partial(
            _search_tile, n_pivots=len(self.pivots), k=k, skip_own=skip_own
        )

        sample = queries.orderBy(F.hash("vec_id"), "vec_id").limit(calibration_queries)
        sample = materialize(sample)
        ground_truth = self._nearest(
            self.visits(sample), partial(search_fn, share=1.0), k
        )
        reach, share = _calibrate(materialize(ground_truth), recall)
        log.info(
            "a query follows %d pivots and reranks %.1f%% of a segment",
            reach,
            100 * share,
        )

        search_fn = partial(search_fn, share=share)
        results = self._nearest(self.visits(queries, reach), search_fn, k)
        if self._skips_segments(reach):
            results = materialize(results)
            complete_ids = results.filter(f"rank = {k:d}").select("query_id")
            retry_queries = queries.join(
                complete_ids.toDF("vec_id"), "vec_id", "left_anti"
            )
            results = results.join(complete_ids, "query_id", "left_semi")
            results = results.unionByName(
                self._nearest(self.visits(retry_queries), search_fn, k)
            )
        return results.select("query_id", "rank", "vec_id", "score")

    def visits(self, queries: DataFrame, reach: int | None = None) -> DataFrame:
        """Replicate each query to every ``segment`` with a lead among its first ``reach`` pivots.

        If ``reach`` is None or exceeds the pivot list length, every segment is probed.
        """
        if not self._skips_segments(reach):
            all_segments = f"explode(sequence(0L, {self.n_segments - 1})) AS segment"
            return queries.selectExpr("*", all_segments)
        leads = materialize(
            self.rows.selectExpr("pivots[0] AS lead", "segment").distinct()
        )
        query_pivots = queries.selectExpr(
            "vec_id", f"explode(slice(pivots, 1, {reach:d})) AS lead"
        )
        routes = (
            lookup_join(query_pivots, leads, ["lead"])
            .select("vec_id", "segment")
            .distinct()
        )
        return queries.join(materialize(routes), "vec_id")

    def save(self, store: Store) -> None:
        width = self.pivots.shape[1]
        pivots = {
            "pivot": np.arange(len(self.pivots)),
            "direction": as_lists(self.pivots),
        }
        store.set_note(
            f"sizes_{width}", {"n_listed": self.n_listed, "n_segments": self.n_segments}
        )
        store.replace(f"pivots_{width}", store.spark.createDataFrame(pa.table(pivots)))
        store.replace(f"vectors_{width}", self.rows)

    @classmethod
    def load(cls, store: Store, width: int) -> PermutationIndex:
        pivot_rows = store.read(f"pivots_{width}").orderBy("pivot").collect()
        pivots = np.array([row["direction"] for row in pivot_rows]).reshape(-1, width)
        return cls(
            store.read(f"vectors_{width}"), pivots, **store.note(f"sizes_{width}")
        )

    def _skips_segments(self, reach: int | None) -> bool:
        return self.n_segments > 1 and reach is not None and reach <= self.n_listed

    def _nearest(self, probes: DataFrame, search_fn: Callable, k: int) -> DataFrame:
        """Cogroup each segment with blocks of its queries and keep each query's global top k."""
        cores = probes.sparkSession.sparkContext.defaultParallelism
        min_blocks = (
            f"least(ceil({cores} / {self.n_segments}), count div {MIN_BLOCK_QUERIES})"
        )
        n_blocks = (
            f"greatest(ceil(count / {MAX_BLOCK_QUERIES}), {min_blocks}) AS n_blocks"
        )
        block_counts = materialize(
            probes.groupBy("segment").count().selectExpr("segment", n_blocks)
        )
        rows, probes = (
            lookup_join(side, block_counts, ["segment"]) for side in (self.rows, probes)
        )
        rows = rows.selectExpr("*", "explode(sequence(0L, n_blocks - 1)) AS block")
        probes = probes.selectExpr("*", "pmod(xxhash64(vec_id), n_blocks) AS block")
        keys = "segment", "block"
        sides = [
            spread(side.drop("n_blocks"), *keys).groupBy(*keys)
            for side in (rows, probes)
        ]
        results = (
            sides[0]
            .cogroup(sides[1])
            .applyInArrow(lambda a, b: search_fn(a, b), _FOUND)
        )
        return top_n_per_group(
            results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )


@dataclass(frozen=True)
class VectorIndex:
    """One index per embedding dimension, since inner products require equal dimensions."""

    parts: dict[int, PermutationIndex]

    def search(self, queries: DataFrame, k: int = 20, **options) -> DataFrame:
        """Run ``PermutationIndex.search`` for each query against vectors of the same dimension."""
        return union_all(
            part.search(queries, k, **options) for part in self.parts.values()
        )

    def save(self, folder: str) -> VectorIndex:
        """Write the index to ``folder`` for ``load_index``, overwriting any existing index."""
        store = Store(next(iter(self.parts.values())).rows.sparkSession, folder)
        with store.transaction():
            store.set_note("parts", {"widths": list(self.parts)})
            for part in self.parts.values():
                part.save(store)
        return load_index(store.spark, folder)


def _build_permutation_index(
    valid_df: DataFrame,
    width: int,
    n_rows: int,
    n_pivots: int,
    n_listed: int,
    segment_rows: int,
) -> PermutationIndex:
    valid_df = valid_df.filter(size("embedding") == width)
    id_hash = xxhash64("vec_id")
    # Prefilter to about 4x the sample size; otherwise every task would send its own top n_pivots rows.
    is_sampled = id_hash / 2.0**64 + 0.5 <= (4 * n_pivots + 64) / max(n_rows, 1)
    sample = valid_df.filter(is_sampled).orderBy(id_hash, "vec_id").take(n_pivots)
    pivots = l2_normalize(
        np.array([row["embedding"] for row in sample]).reshape(-1, width)
    )
    pivots = np.unique(pivots, axis=0)
    n_listed = min(n_listed, math.ceil(len(pivots) / 2))

    indexed = materialize(_with_pivots(valid_df, pivots, n_listed))
    sort_keys = indexed.selectExpr(
        f"{_LENGTH_CLASS} AS length_class", "pivots[0] AS lead", "vec_id"
    )
    numbered = with_running_total(sort_keys, "place", lit(1), sort_keys.columns)
    segments = numbered.selectExpr("vec_id", f"place div {segment_rows:d} AS segment")
    rows = materialize(
        indexed.join(segments, "vec_id").select("segment", *indexed.columns)
    )
    return PermutationIndex(
        rows, pivots, n_listed, max(math.ceil(n_rows / segment_rows), 1)
    )


def build_index(
    vectors: DataFrame,
    n_pivots: int = 1024,
    n_listed: int = 64,
    segment_rows: int = 16_384,
) -> VectorIndex:
    """Index each ``vec_id, embedding`` row by its ``n_listed`` nearest pivots.

    Each embedding dimension gets its own index, with at most ``n_pivots`` of its vectors sampled as
    pivots. No other vectors are collected to the driver.

    Vectors that are null or zero, or have a null or non-finite component, are dropped, as are rows
    with a null id. Duplicate ids keep the greatest embedding. Other columns are ignored, and an
    empty index returns no results.
    """
    if not 0 < n_listed <= n_pivots <= MAX_PIVOTS:
        raise ValueError(
            f"n_listed must lie between 1 and n_pivots, which is at most {MAX_PIVOTS}"
        )
    valid_df = materialize(_filter_valid_vectors(vectors))
    params = (n_pivots, n_listed, segment_rows)
    counts = sorted(valid_df.groupBy(size("embedding")).count().collect()) or [(1, 0)]
    return VectorIndex(
        {
            width: _build_permutation_index(valid_df, width, n, *params)
            for width, n in counts
        }
    )


def load_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load the index most recently written to ``folder`` by ``VectorIndex.save``."""
    store = Store(spark, folder)
    return VectorIndex(
        {w: PermutationIndex.load(store, w) for w in store.note("parts")["widths"]}
    )

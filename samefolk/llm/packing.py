"""Order-preserving packing of documents into training sequences using dynamic programming.

Document tokens are concatenated into one stream, which is split into context windows. A cut is free
at a document boundary, has a small penalty at a sentence boundary and a large one mid-sentence, and
each padding token costs 1. The optimal cuts are found in linear time with a monotonic queue.

The stream is partitioned into runs of consecutive documents, and each run is solved independently.
Runs have a fixed size, so the cuts depend on neither the cluster nor the amount of later text.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from samefolk.llm.frames import with_running_total
from samefolk.llm.hashing import concat_ranges, slice_batches
from samefolk.llm.tokens import TOKEN_ID_DTYPE, Encoder
from samefolk.operators.kernels import apply_arrow_kernel
from samefolk.runtime.scratch import materialize

# Each task processes up to TASK_RUNS runs sequentially, provided at least FEW_TASKS tasks remain.
TASK_RUNS = 3
FEW_TASKS = 6
# Bounds the data collected to the driver (two numbers per task). Larger inputs use more runs per task.
MAX_TASKS = 200_000

# Tokenizer batch size in bytes. Repeated words are encoded only once per batch.
_ENCODED_BYTES = 2 << 20
_PIECES = (
    "doc_id long, position long, start long, length long, doc_tokens long, sequence_id long, "
    "offset long, token_ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: sequences hold at most ``window`` tokens, and ``end_id`` ends each document.

    Penalties are measured in padding tokens. A sentence can be split every ``stride`` tokens. A run
    contains the documents that start within the same ``run_bytes`` of text, and a task holds the
    tokens of one run in memory at a time.
    """

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 32
    truncation_penalty: int = 256
    stride: int = 64
    run_bytes: int = 6 << 20

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window or self.run_bytes < 1:
            raise ValueError(
                "stride must lie between 1 and the window, and runs need a size"
            )

    def possible_cuts(
        self, document_ends: np.ndarray, sentence_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate cut positions, ascending from 0, and their penalties."""
        cut_types = np.zeros(document_ends[-1] + 1, np.uint8)
        cut_types[sentence_ends], cut_types[document_ends], cut_types[0] = 2, 1, 1
        bounds = np.flatnonzero(cut_types)
        n_inner = (np.diff(bounds) - 1) // self.stride
        steps = concat_ranges(np.ones_like(n_inner), n_inner)
        cut_types[np.repeat(bounds[:-1], n_inner) + self.stride * steps] = 3
        cut_points = np.flatnonzero(cut_types)
        penalty_by_type = np.array(
            [0, 0, self.sentence_penalty, self.truncation_penalty]
        )
        return cut_points, penalty_by_type[cut_types[cut_points]]


def find_optimal_cuts(
    cut_points: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the cuts from the first cut point to the last that minimize padding plus penalties.

    Padding is the total window capacity minus a constant token count, so each window can be charged
    its full size. The best predecessor of a cut point is then the cheapest one at most a window
    before it. The queue holds those candidates in order of increasing cost.
    """
    queue = deque([(0, cut_points[0], None)])
    for cut_point, penalty in zip(cut_points[1:], penalties[1:]):
        while queue[0][1] < cut_point - window:
            queue.popleft()
        predecessor = queue[0]
        cost = predecessor[0] + window + penalty
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, cut_point, predecessor))
    cuts, node = [], queue[-1]
    while node:
        _, cut_point, node = node
        cuts.append(cut_point)
    return cuts[::-1]


def _encode_documents(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    packing: PackingConfig,
    offsets: np.ndarray,
) -> Iterator[tuple]:
    """Yield ``(run, task, doc_id, position, ids)`` per document, given each task's byte offset."""
    end_token = np.array([packing.end_id], TOKEN_ID_DTYPE).tobytes()
    n_bytes = 0
    for batch in slice_batches(batches, "text", max_bytes=_ENCODED_BYTES):
        columns = (
            batch[name].to_pylist() for name in ("size", "task", "doc_id", "position")
        )
        for size, task, *key, ids in zip(*columns, encoder.encode(batch["text"])):
            yield (
                offsets[task] + n_bytes
            ) // packing.run_bytes, task, *key, ids + end_token
            n_bytes += size


def _pack_runs(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    packing: PackingConfig,
    offsets: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(vocabulary.value)
    n_sequences = 0
    for _, run in groupby(
        _encode_documents(batches, encoder, packing, offsets), itemgetter(0)
    ):
        _, tasks, doc_ids, positions, documents = zip(*run)
        stream = b"".join(documents)
        doc_tokens = (
            np.array([len(ids) for ids in documents]) // TOKEN_ID_DTYPE.itemsize
        )
        doc_ends = np.cumsum(doc_tokens)
        sentence_ends = encoder.sentence_ends(np.frombuffer(stream, TOKEN_ID_DTYPE))
        cut_points, penalties = packing.possible_cuts(doc_ends, sentence_ends)
        cuts = np.array(
            find_optimal_cuts(cut_points.tolist(), penalties.tolist(), packing.window)
        )

        bounds = np.union1d(cuts, doc_ends)
        starts = bounds[:-1]
        doc_index = np.searchsorted(doc_ends, starts, "right")
        sequence_index = np.searchsorted(cuts, starts, "right") - 1
        buffers = (bounds * TOKEN_ID_DTYPE.itemsize).astype(np.int32), stream
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()).take(doc_index),
                "position": pa.array(positions, pa.int64()).take(doc_index),
                "start": starts - (doc_ends - doc_tokens)[doc_index],
                "length": np.diff(bounds),
                "doc_tokens": doc_tokens[doc_index],
                "sequence_id": (tasks[0] << 32) + n_sequences + sequence_index,
                "offset": starts - cuts[sequence_index],
                "token_ids": pa.Array.from_buffers(
                    pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
                ),
            }
        )
        n_sequences += len(cuts) - 1
    # The Python worker is reused, so release pooled memory for later tasks.
    pa.default_memory_pool().release_unused()


def _compute_task_boundaries(
    texts: DataFrame, run_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position of every task but the first, and the byte offset of every task."""
    position_expr = f"coalesce(position, {np.iinfo(np.int64).min}L) AS position"
    sizes = materialize(texts.selectExpr(position_expr, "size"))
    n_runs = (sizes.agg(F.sum("size")).first()[0] or 0) // run_bytes + 1
    task_bytes = (
        max(min(n_runs // FEW_TASKS, TASK_RUNS), n_runs // MAX_TASKS + 1) * run_bytes
    )
    task_starts = [(0, 0)]
    if n_runs > 1:
        with_offsets = with_running_total(sizes, "before", "size", ["position"])
        tasks = with_offsets.groupBy(expr(f"before div {task_bytes}"))
        task_starts = sorted(
            row[1:] for row in tasks.min("position", "before").collect()
        )
    positions, offsets = np.array(task_starts, np.int64).T
    positions, unique_indices = np.unique(positions, return_index=True)
    return positions[1:], offsets[unique_indices]


def _assign_tasks(positions: pa.Array, starts: np.ndarray) -> pa.Array:
    filled_positions = positions.fill_null(np.iinfo(np.int64).min).to_numpy()
    return pa.array(np.searchsorted(starts, filled_positions, "right"), pa.int32())


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    packing: PackingConfig = PackingConfig(),
    order: Column | str = "doc_id",
) -> DataFrame:
    """Tokenize the documents and pack them into sequences by ascending integer ``order``.

    Returns one row per document piece in a sequence: ``doc_id``, ``position`` (the ``order`` value),
    ``start`` and ``length`` within the document's ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, and ``token_ids`` as little-endian uint32 values. Every token belongs to exactly
    one piece. Sequence ids increase with the order but are not consecutive.

    Every row is treated as a document, including duplicates and rows with a null id. A null or empty
    text yields only the end token, and a long text spans as many sequences as needed. Null order
    values sort first, and ties are broken by id and then by text hash. Other columns are ignored,
    and empty input produces empty output.
    """
    position = (
        (col(order) if isinstance(order, str) else order).cast("long").alias("position")
    )
    size = expr("coalesce(octet_length(text), 0) + 1L AS size")
    texts = docs.select(col("doc_id").cast("long"), position, size, "text")
    starts, offsets = _compute_task_boundaries(texts, packing.run_bytes)
    tasks = texts.withColumn(
        "task", apply_arrow_kernel(_assign_tasks, "position", "int", starts=starts)
    )
    tasks = tasks.repartitionById(len(offsets), "task")
    tasks = tasks.sortWithinPartitions("position", "doc_id", xxhash64("text"))
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    pack = partial(_pack_runs, vocabulary=vocabulary, packing=packing, offsets=offsets)
    return tasks.mapInArrow(pack, _PIECES)


def build_padded_sequences(
    pieces: DataFrame, window: int = PackingConfig.window, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into training sequences: ``sequence_id, piece_lengths, token_ids``.

    ``token_ids`` is padded to ``window`` ids. ``piece_lengths`` gives the attention mask boundaries.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padding = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        col("pieces.length").alias("piece_lengths"),
        rpad(ids, window * TOKEN_ID_DTYPE.itemsize, padding).alias("token_ids"),
    )

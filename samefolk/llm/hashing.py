"""Vectorized token hashing for batches of text, run with NumPy inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
# Bytes of text per slice, small enough for the working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * GOLDEN_GAMMA + second)


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable = chained
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The last two spans may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], *text_cols: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that hold about ``max_bytes`` across ``text_cols``."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in text_cols
        )
        slice_ids = (np.cumsum(sizes) - sizes) // max_bytes
        for start, end in pairwise(
            np.flatnonzero(np.diff(slice_ids, prepend=-1, append=-1))
        ):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about ``n_rows``, splitting only where ``key`` changes."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        keys = table[key].to_numpy()
        key_boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        split_points = [
            0,
            *key_boundaries[np.diff(key_boundaries // n_rows, prepend=0) > 0],
        ]
        for start, end in pairwise(split_points):
            yield table.slice(start, end - start)
        pending = table.slice(split_points[-1]).to_batches()
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)


def token_hashes(texts: pa.Array, class_table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per token, and the offsets that delimit each text's tokens.

    ``class_table`` maps each byte value to a class. A token is a run of bytes of the same nonzero
    class, and the space character must map to 0. A null text has no tokens.
    """
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = b" ".join([b"", *encoded, b" " * 8])
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    is_token = byte_classes[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_token]
    lengths = np.diff(boundaries)[is_token]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_tokens = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_tokens] - 1) // 8
    token_idx = np.repeat(long_tokens, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    np.add.at(
        hashes,
        token_idx,
        hash_chunks(
            starts[token_idx] + chunk_offsets, lengths[token_idx] - chunk_offsets
        ),
    )

    text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    return hashes, np.searchsorted(starts, text_starts)

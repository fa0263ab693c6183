"""Piece tables as Spark columns, for editing text without modifying the underlying buffers.

A piece table is an array of ``buffer, start, length`` descriptors, each referencing a range of UTF-8
bytes in one of the row's buffers. Splitting and reordering change only the descriptors. The buffers
are read when a table is rendered or hashed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    flatten,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    when,
)

from samefolk.llm.spans import let
from samefolk.operators.kernels import apply_arrow_kernel
from samefolk.runtime.frames import evaluate_once


def piece(buffer: Column | int, start: Column | int, length: Column | int) -> Column:
    fields = {"buffer": buffer, "start": start, "length": length}
    return struct(
        *[lit(value).cast("int").alias(name) for name, value in fields.items()]
    )


def whole(text: Column, buffer: int = 0) -> Column:
    """Return a single-piece table covering all of ``text``, which must not be null."""
    return array(piece(buffer, 0, octet_length(text)))


def split(pieces: Column, index: int, n_bytes: Column | int) -> Column:
    """Split the piece at zero-based ``index`` after ``n_bytes``. Either part may be empty."""

    def split_piece(entry: Column, i: Column) -> Column:
        head = piece(entry["buffer"], entry["start"], n_bytes)
        tail = piece(
            entry["buffer"], entry["start"] + n_bytes, entry["length"] - n_bytes
        )
        return when(i == index, array(head, tail)).otherwise(array(entry))

    return flatten(transform(pieces, split_piece))


def permute(pieces: Column, order: Column) -> Column:
    """Reorder the pieces by the indices in ``order``."""
    return let(pieces, lambda table: transform(order, lambda index: table[index]))


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of the permutation ``order``."""
    return sorted(range(len(order)), key=order.__getitem__)


def render(pieces: Column, *buffers: Column) -> Column:
    """Reconstruct the text from a piece table and its buffers."""

    def concat_pieces(data: Column) -> Column:
        def read_piece(entry: Column) -> Column:
            return substring(
                data[entry["buffer"]], entry["start"] + 1, entry["length"]
            ).cast("string")

        return array_join(transform(pieces, read_piece), "")

    return let(array(*[buffer.cast("binary") for buffer in buffers]), concat_pieces)


def _hash_piece_tables(described: pa.StructArray) -> pa.Array:
    tables, *buffers = described.flatten()
    descriptors = zip(
        *(field.to_numpy().tolist() for field in tables.flatten().flatten())
    )
    rows = zip(*(column.cast(pa.large_binary()) for column in buffers))
    digests = []
    for n_pieces, row in zip(pc.list_value_length(tables).to_pylist(), rows):
        views = [memoryview(value.as_buffer()) for value in row]
        digest = hashlib.sha256()
        for buffer, start, length in islice(descriptors, n_pieces):
            digest.update(views[buffer][start : start + length])
        digests.append(digest.hexdigest())
    return pa.array(digests, pa.string())


def with_hashes(df: DataFrame, **tables: Sequence[Column]) -> DataFrame:
    """Add a SHA-256 hex digest column for each named table, passed as ``(pieces, *buffers)``.

    The hash is updated piece by piece, so the full text is never materialized.
    """
    # Spark can't pass lambda expressions to Python UDFs, so evaluate the arguments first.
    for name, columns in tables.items():
        df = df.withColumn(name, evaluate_once(struct(*columns)))
    return df.withColumns(
        {
            name: apply_arrow_kernel(_hash_piece_tables, name, "string")
            for name in tables
        }
    )

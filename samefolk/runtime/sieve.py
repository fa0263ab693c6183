"""Bloom filtering to avoid shuffling a large table for a join that few of its rows match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from samefolk.runtime.scratch import materialize

# Caps the broadcast bitset at 32 MB. Beyond 17 million hashes, the false positive rate rises.
MAX_ROWS = 1 << 18
# The ``hash_expr`` for filtering records by ID, regardless of the ID's data type.
BY_ID = "xxhash64(string(id))"

_WORDS_PER_ROW = 16
_HASHES_PER_ROW = 64


class BloomFilter:
    """A Bloom filter over the 64-bit hashes given by ``hash_expr`` in ``keys_df``.

    It is only a prefilter: false positives are possible, so matches still need an exact comparison.
    """

    def __init__(self, keys_df: DataFrame, hash_expr: str) -> None:
        n_rows = min(keys_df.count() // _HASHES_PER_ROW + 1, MAX_ROWS)
        row_index = f"pmod(shiftright({hash_expr}, 22), {n_rows})"
        word_index = f"int(pmod({hash_expr}, {_WORDS_PER_ROW}))"
        bit_positions = (
            f"int(shiftright({hash_expr}, {shift}) & 63)" for shift in (4, 10, 16)
        )
        bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        word_aggs = ", ".join(
            f"bit_or(if(word = {i}, bits, 0L))" for i in range(_WORDS_PER_ROW)
        )
        bitmasks_df = keys_df.selectExpr(
            f"{row_index} AS _sieve_row", f"{word_index} AS word", f"{bitmask} AS bits"
        )
        self._table = bitmasks_df.groupBy("_sieve_row").agg(
            expr(f"array({word_aggs}) AS _sieve_words")
        )
        self._passes = f"{row_index} = _sieve_row AND ({bitmask}) & ~_sieve_words[{word_index}] = 0"

    def kept(self) -> BloomFilter:
        """Materialize the bitset so that several jobs in a ``scratch_scope`` can reuse it."""
        self._table = materialize(self._table)
        return self

    def passing(self, df: DataFrame) -> DataFrame:
        """Return matching rows, plus false positives. Rows with equal hashes get the same result."""
        return df.join(broadcast(self._table), expr(self._passes), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely don't match, i.e. the complement of ``passing``."""
        return df.join(broadcast(self._table), expr(self._passes), "left_anti")

"""Comparison expressions for record pairs joined into a single row. Nulls never match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, expr, lpad, reverse, size, try_divide

from samefolk.runtime.frames import quoted


def pair_column_names(columns: Sequence[str]) -> tuple[list[str], list[str]]:
    """Return the ``left_``- and ``right_``-prefixed names of ``columns`` in a record pair."""
    return [f"left_{c}" for c in columns], [f"right_{c}" for c in columns]


def _weighted_agreement(
    left: Sequence[str], right: Sequence[str], weights: Sequence[int]
) -> Column:
    terms = zip(left, right, weights, strict=True)
    return expr(
        " + ".join(f"if({quoted(a)} = {quoted(b)}, {w}, 0)" for a, b, w in terms)
    )


def agreement_mask(left: Sequence[str], right: Sequence[str]) -> Column:
    """Return a bitmask in which bit i is set when the two records match on column i."""
    return _weighted_agreement(left, right, [1 << i for i in range(len(left))])


def matching_columns(left: Sequence[str], right: Sequence[str]) -> Column:
    """Return the number of matching columns."""
    return _weighted_agreement(left, right, [1] * len(left))


def similarity(left: Sequence[str], right: Sequence[str]) -> Column:
    """Return the fraction of columns that match."""
    return matching_columns(left, right) / len(left)


def agreement_text(mask: str, n_columns: int) -> Column:
    """Format an agreement mask as one character per column: ``1`` for a match, otherwise ``0``."""
    return reverse(lpad(F.bin(mask), n_columns, "0"))


def edit_similarity(left: str, right: str) -> Column:
    """Return 1 - Levenshtein distance / max length, or null if either is null or both are empty."""
    a, b = quoted(left), quoted(right)
    return expr(
        f"1 - try_divide(levenshtein({a}, {b}), greatest(length({a}), length({b})))"
    )


def set_overlap_counts(left: str, right: str) -> tuple[Column, Column]:
    """Return the intersection size and the sum of the sizes of two deduplicated arrays."""
    return size(array_intersect(left, right)), size(left) + size(right)


def jaccard(shared: Column, total: Column) -> Column:
    """Compute the Jaccard similarity from the output of ``set_overlap_counts``."""
    return try_divide(shared, total - shared)


def dice(shared: Column, total: Column) -> Column:
    """Compute the Dice coefficient from the output of ``set_overlap_counts``."""
    return try_divide(2 * shared, total)

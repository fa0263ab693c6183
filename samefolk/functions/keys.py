"""Composite keys built from multiple attribute columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, sha2, when

from samefolk.runtime.frames import quoted

# "strict" keys are equal only if their values are equal. "compat" keys concatenate non-null values
# with an unescaped "_", so nulls and underscores can cause key collisions.
KEY_MODES = ("strict", "compat")


def _escape_key_sql(column: str) -> str:
    return f"replace(replace(string({quoted(column)}), '%', '%25'), '|', '%7C')"


def _key_parts(columns: Sequence[str], key_mode: str) -> tuple[str, list[str]]:
    if key_mode == "strict":
        return "|", [_escape_key_sql(c) for c in columns]
    if key_mode == "compat":
        return "_", [f"string({quoted(c)})" for c in columns]
    raise ValueError(f"key_mode must be one of {KEY_MODES}, not {key_mode!r}")


def null_mask(columns: Sequence[str]) -> Column:
    """Return a bitmask in which bit i is set when column i is null."""
    return expr(
        " + ".join(
            f"if({quoted(c)} IS NULL, {1 << i}, 0)" for i, c in enumerate(columns)
        )
    )


def block_key(columns: Sequence[str], key_mode: str = "strict") -> Column:
    """Build a blocking key from ``columns``. A strict key is null if any column is null."""
    separator, parts = _key_parts(columns, key_mode)
    key = expr(f"concat_ws('{separator}', {', '.join(parts)})")
    return when(null_mask(columns) == 0, key) if key_mode == "strict" else key


def masked_key(columns: Sequence[str], mask: str, key_mode: str = "strict") -> Column:
    """Build a key from the non-null columns selected by the bitmask column ``mask``."""
    separator, parts = _key_parts(columns, key_mode)
    masked_parts = [
        f"if({mask} & {1 << i} = 0, NULL, {part})" for i, part in enumerate(parts)
    ]
    return expr(f"concat_ws('{separator}', {', '.join(masked_parts)})")


def masked_digest(columns: Sequence[str], mask: str) -> Column:
    """Return a 64-bit hash of ``mask`` and the values it selects. Collisions are possible."""
    masked_parts = [
        f"if({mask} & {1 << i} = 0, NULL, {quoted(c)})" for i, c in enumerate(columns)
    ]
    return expr(f"xxhash64({mask}, {', '.join(masked_parts)})")


def split_key_values(key: str, width: int) -> list[Column]:
    """Split a strict key into its unescaped values, as columns ``v1`` to ``v<width>``."""
    return [
        expr(
            f"replace(replace(split_part({key}, '|', {i}), '%7C', '|'), '%25', '%') AS v{i}"
        )
        for i in range(1, width + 1)
    ]


def entity_key(columns: Sequence[str]) -> Column:
    """Build a record signature. Signatures match if and only if all values are null-safe equal."""
    parts = [f"coalesce({_escape_key_sql(c)}, '%00')" for c in columns]
    return expr(f"concat_ws('|', {', '.join(parts)})")


def masked_subkey(values: str, n_columns: int, mask: str) -> Column:
    """Build the strict key selected by ``mask`` from ``values``, a split ``entity_key``."""
    masked_parts = [
        f"if({mask} & {1 << i} = 0, NULL, {values}[{i}])" for i in range(n_columns)
    ]
    key = f"concat_ws('|', {', '.join(masked_parts)})"
    return expr(f"if('%00' IN ({', '.join(masked_parts)}), NULL, {key})")


def salted_hash(value: Column, salt: str) -> Column:
    """Return the salted SHA-256 hash of ``value`` as a hex string."""
    if not salt:
        raise ValueError("the salt must not be empty")
    return sha2(concat(lit(f"{len(salt)}:{salt}"), value), 256)

"""Type inference for string columns, across many files at once."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bool_or,
    btrim,
    col,
    expr,
    length,
    lit,
    lower,
    regexp_replace,
    when,
)

from samefolk.functions.text import parse_iso_date
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join

# One bit per type, in order of preference. A column takes the first type that fits all values.
INT = 1
BIGINT = 2
DOUBLE = 4
DATE = 8
BOOLEAN = 16
# Integers of any length. Those beyond bigint are reported as double but keep all digits in keys.
INTEGRAL = 32
_DOUBLE_DIGITS = 15
_TYPE_NAMES = {
    INT: "int",
    BIGINT: "bigint",
    DOUBLE: "double",
    DATE: "date",
    BOOLEAN: "boolean",
}


def compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types that a string can be parsed as, or null for null input."""
    integer_mask = (
        when(value.try_cast("int").isNotNull(), INT | BIGINT | DOUBLE)
        .when(value.try_cast("bigint").isNotNull(), BIGINT | DOUBLE)
        .otherwise(DOUBLE)
    )
    return (
        when(value.rlike(r"\A[+-]?\d+\z"), integer_mask + INTEGRAL)
        .when(value.rlike(r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"), DOUBLE)
        .when(parse_iso_date(value).isNotNull(), DATE)
        .when(value.rlike(r"\A(?i:true|false)\z"), BOOLEAN)
        .when(value.isNotNull(), 0)
    )


def type_name(mask_col: str) -> Column:
    """Return the name of the first type whose bit is set in ``mask_col``, or else ``string``."""
    cases = " ".join(
        f"WHEN {mask_col} & {bit} > 0 THEN '{name}'"
        for bit, name in _TYPE_NAMES.items()
    )
    return expr(f"CASE {cases} ELSE 'string' END")


def _normalize_number(number: Column) -> Column:
    """Strip a plus sign, leading zeros, the minus of a zero, and trailing fractional zeros."""
    number = regexp_replace(number, r"\A(?:\+|-(?=0++\z))?(-?)0*(?=\d)", "$1")
    return regexp_replace(number, r"(?:(\.\d*[1-9])|\.)0*+\z", "$1")


def _format_as_double(number: Column) -> Column:
    """Format a numeric string as a double, or only normalize it if that would lose precision."""
    digits = btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))
    value = number.try_cast("double")
    in_range = F.abs(value).between(sys.float_info.min, sys.float_info.max) | (
        digits == ""
    )
    is_exact = in_range & (length(digits) <= _DOUBLE_DIGITS)
    return when(is_exact, value.cast("string")).otherwise(_normalize_number(number))


def apply_inferred_types(
    records: DataFrame, columns: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Normalize values according to each party's inferred column type, e.g. 00123 becomes 123.

    Integers are widened when another party in the same scope has decimals in that column, so 1
    matches 1.0. Values are unchanged for a party whose column is inferred as string. Distinct
    numbers never become equal, however many digits they have.
    """
    party_keys = [*scope, "origin"]
    type_masks = records.groupBy(*party_keys).agg(
        *[bit_and(compatible_type_mask(col(c))).alias(f"{c}_fits") for c in columns]
    )
    widen_flags = {
        f"{c}_widened": bool_or(expr(f"{c}_fits = {DOUBLE}")).over(
            Window.partitionBy(*scope)
        )
        for c in columns
    }
    normalized_cols = {
        c: when(
            expr(f"{c}_fits & {DOUBLE} > 0 AND {c}_widened"), _format_as_double(col(c))
        )
        .when(expr(f"{c}_fits & {INTEGRAL} > 0"), _normalize_number(col(c)))
        .when(expr(f"{c}_fits = {BOOLEAN}"), lower(c))
        .otherwise(col(c))
        for c in columns
    }
    typed = lookup_join(
        records, materialize(type_masks.withColumns(widen_flags)), party_keys
    )
    return typed.withColumns(normalized_cols).select(*records.columns)

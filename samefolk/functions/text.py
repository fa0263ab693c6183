"""Text normalization, tokenization and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)


def _normalize_nfd(text: Column) -> Column:
    """Apply Unicode NFD normalization using Spark's bundled ICU library. ASCII text is skipped."""
    nfd = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    return when(octet_length(text) > length(text), nfd).otherwise(text)


def fold(text: Column) -> Column:
    """Normalize text to lowercase words separated by single spaces, without accents or punctuation."""
    unaccented = lower(regexp_replace(_normalize_nfd(text), r"\p{M}+", ""))
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{Nd}]+", " "))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def lower_and_trim(text: Column | str) -> Column:
    """Lowercase and trim the text, returning null if the result is empty."""
    return null_if_empty(trim(lower(text)))


def extract_digits(text: Column | str) -> Column:
    """Return the ASCII digits in the text, or null if there are none."""
    return null_if_empty(regexp_replace(text, "[^0-9]+", ""))


def words(text: Column | str) -> Column:
    """Tokenize the lowercased text into runs of letters and decimal digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def grams(text: Column | str, size: int) -> Column:
    """Return the distinct character n-grams of the text, each ``size`` code points long."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{size}}}))."), 1))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is invalid."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd, dd/MM/yyyy or yyyyMMdd date, returning null if it is invalid."""
    year_first = regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$2-$1")
    return parse_iso_date(
        regexp_replace(year_first, r"\A(\d{4})(\d\d)(\d\d)\z", "$1-$2-$3")
    )

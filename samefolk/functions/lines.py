"""Parsers for individual CSV and JSON lines whose schema varies between files.

``from_csv`` requires a single schema for all rows and accepts malformed quoting, so CSV lines are
validated and split with regular expressions instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    transform_values,
    trim,
    when,
    xxhash64,
)

# A single RFC 4180 field. Possessive quantifiers avoid stack overflows on long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Captures the text from the previous match to the next unquoted JSON number, then the number.
_JSON_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*:)"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strip_bom(line: Column | str) -> Column:
    return regexp_replace(line, r"\A\x{FEFF}", "")


def is_blank(line: Column | str) -> Column:
    return trim(line) == ""


def parse_csv_line(line: Column) -> Column:
    """Parse a CSV line into an array of unquoted fields, or null if its quoting is invalid."""

    def unquote(field: Column) -> Column:
        inner = substring(field, 2, length(field) - 2)
        return when(
            field.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        transform(raw_fields, unquote),
    )


def parse_json_object(line: Column) -> Column:
    """Parse a line into a string map in source order, or null unless it is a single JSON object.

    ``from_json`` ignores trailing content after a complete value, so the line is wrapped in an
    array and accepted only if the next element is the appended sentinel. ``from_json`` would also
    round numbers, so each number is temporarily quoted and delimited by sentinels during parsing.
    """
    sentinel = concat(lit("#"), F.hex(xxhash64(line)), lit("#"))
    prefix = concat(lit('"'), sentinel)
    suffix = concat(sentinel, lit('"'))
    quoted_json = regexp_replace(
        line, _JSON_NUMBER_PATTERN, format_string("$1%s$2%s", prefix, suffix)
    )
    wrapped_json = concat(
        lit("[["), quoted_json, lit(',{"mark":"'), sentinel, lit('"}]]')
    )
    parsed = from_json(
        wrapped_json, "array<array<map<string,string>>>", _STRICT_JSON_OPTIONS
    )
    validated = transform(
        parsed, lambda items: when(get(items, 1)["mark"] == sentinel, get(items, 0))
    )
    return transform_values(
        get(validated, 0),
        lambda _, value: reduce(replace, (prefix, suffix, sentinel), value),
    )

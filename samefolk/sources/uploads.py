"""Parsing and validation of uploaded text files, stored as one row per line.

Lines from all files are processed together. Only headers are handled per file, so a file of any
size is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    size,
    split,
    transform,
    when,
)

from samefolk.functions.lines import (
    parse_csv_line,
    is_blank,
    parse_json_object,
    strip_bom,
)
from samefolk.operators.cleaning import standardize_elements
from samefolk.runtime.frames import evaluate_once
from samefolk.runtime.skew import lookup_join

FILE_KEY = ("linkage_id", "party_id", "file_name")
LINE_KEY = (*FILE_KEY, "line_no")

# Upload limits: maximum file size and allowed formats.
MAX_UPLOAD_BYTES = 50 * 1024 * 1024
UPLOAD_FORMATS = ("csv", "json", "xlsx", "parquet", "txt")
# Formats with one record per line.
LINE_FORMATS = ("csv", "txt", "json")


def file_format() -> Column:
    """Return the lowercase extension of ``file_name``, or an empty string if it has none."""
    return expr(
        "if(contains(file_name, '.'), lower(substring_index(file_name, '.', -1)), '')"
    )


def filter_by_format(lines: DataFrame, *formats: str) -> DataFrame:
    """Filter to lines from files with one of the given extensions."""
    return lines.filter(file_format().isin(*formats))


def _non_blank_lines(lines: DataFrame) -> DataFrame:
    """Strip the byte order mark from each file's first line, and drop blank lines."""
    first_line_text = when(expr("line_no = 0"), strip_bom("line_text"))
    return lines.withColumn("line_text", coalesce(first_line_text, "line_text")).filter(
        ~is_blank("line_text")
    )


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank CSV lines into ``fields``, which is null if the quoting is invalid."""
    return _non_blank_lines(lines).withColumn(
        "fields", parse_csv_line(col("line_text"))
    )


def parse_tsv_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank tab-separated lines into ``fields``."""
    return _non_blank_lines(lines).withColumn("fields", split("line_text", "\t"))


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Add lowercase ``names`` and their ``fields``, both null unless the line is one JSON object."""
    parsed_df = _non_blank_lines(lines).withColumn(
        "members", parse_json_object(col("line_text"))
    )
    return parsed_df.selectExpr(
        *lines.columns,
        "transform(map_keys(members), name -> lower(name)) AS names",
        "map_values(members) AS fields",
    )


def extract_headers(parsed_df: DataFrame) -> DataFrame:
    """Return the lowercase column ``names`` of each file that has a header."""
    return parsed_df.filter("line_no = 0").selectExpr(
        *FILE_KEY, "transform(fields, f -> lower(f)) AS names"
    )


def well_formed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed_df.withColumn("fields", evaluate_once(col("fields"))).filter(
        "fields IS NOT NULL"
    )


def data_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed lines, excluding the header."""
    return well_formed_lines(parsed_df.filter("line_no > 0"))


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, to be quarantined for their party to correct."""
    return parsed_df.filter("fields IS NULL").select(*LINE_KEY, "line_text")


def column_positions(column_names: Column) -> Column:
    """Return each column name's first zero-based index in ``names``, negative if it is missing."""
    positions = transform(
        column_names, lambda name: array_position("names", lower(name)) - 1
    )
    return positions.cast("array<int>").alias("positions")


def extract_fields(columns: Sequence[str]) -> list[Column]:
    """Extract the ``fields`` at ``positions`` as named columns. Empty or missing ones are null."""
    return [
        expr(f"nullif(get(fields, get(positions, {i})), '')").alias(name)
        for i, name in enumerate(columns)
    ]


def read_by_header(
    parsed_df: DataFrame, file_headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per data line, resolving ``columns`` against its file's header."""
    positions_df = file_headers.select(*FILE_KEY, column_positions(lit(list(columns))))
    return lookup_join(data_lines(parsed_df), positions_df, FILE_KEY, "left").select(
        *LINE_KEY, *extract_fields(columns)
    )


def refused_files(lines: DataFrame) -> DataFrame:
    """Return the files that ``read_lines`` skips because their format is unsupported."""
    return lines.select(*FILE_KEY).distinct().filter(~file_format().isin(*LINE_FORMATS))


def read_lines(
    lines: DataFrame, columns: Sequence[str], standards: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse CSV, TSV and JSON Lines files, and return the records and the malformed lines.

    Field names that match a ``spelling`` in ``standards`` are mapped to its ``standard``.
    """
    delimited_df = parse_csv_lines(filter_by_format(lines, "csv")).unionByName(
        parse_tsv_lines(filter_by_format(lines, "txt"))
    )
    file_headers = extract_headers(delimited_df)
    json_df = parse_json_lines(filter_by_format(lines, "json"))
    if standards is not None:
        file_headers = standardize_elements(file_headers, "names", standards, FILE_KEY)
        json_df = standardize_elements(json_df, "names", standards, LINE_KEY)
    json_records = (
        well_formed_lines(json_df)
        .select("*", column_positions(lit(list(columns))))
        .select(*LINE_KEY, *extract_fields(columns))
    )
    records = read_by_header(delimited_df, file_headers, columns).unionByName(
        json_records
    )
    return records, malformed_lines(delimited_df.filter("line_no > 0")).unionByName(
        malformed_lines(json_df)
    )


def validate_files(
    lines: DataFrame, linkages: DataFrame, max_bytes: int = MAX_UPLOAD_BYTES
) -> DataFrame:
    """Return one row per file with its size, ``verdict`` and match column ``positions``."""
    # Include the header in the grouping key to capture it in the same scan and avoid a sort.
    partial_stats = lines.groupBy(
        *FILE_KEY, expr("if(line_no = 0, line_text, NULL) AS header")
    ).agg(
        count("*").alias("n_lines"),
        expr("sum(octet_length(line_text) + 1L) AS size_bytes"),
        F.max("line_no").alias("last_line"),
    )
    file_stats = partial_stats.groupBy(*FILE_KEY).agg(
        *[F.sum(name).alias(name) for name in ("n_lines", "size_bytes")],
        F.max("last_line").alias("last_line"),
        F.max(strip_bom("header")).alias("header"),
    )
    header_names = transform(parse_csv_line(col("header")), lambda name: lower(name))
    missing_expr = "filter(match_columns, c -> NOT coalesce(array_contains(names, lower(c)), false))"
    verdict = (
        when(col("size_bytes") > max_bytes, "too_large")
        .when(~file_format().isin(*UPLOAD_FORMATS), "bad_extension")
        .when(size("missing_columns") > 0, "missing_columns")
        .otherwise("ok")
    )
    return (
        file_stats.withColumn("names", when(~is_blank("header"), header_names))
        .join(linkages.select("linkage_id", "match_columns"), "linkage_id", "left")
        .withColumn("missing_columns", expr(f"coalesce({missing_expr}, array())"))
        .select(
            *file_stats.drop("header").columns,
            "missing_columns",
            verdict.alias("verdict"),
            column_positions(col("match_columns")),
        )
    )

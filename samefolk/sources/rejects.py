"""Strict text file parsing: every line is classified as a header, a valid record or a reject.

Spark's built-in readers silently pad short lines, truncate long ones, guess at broken quoting and
skip blank lines. Here each line is validated independently, against only its file's header.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    map_values,
    size,
    split,
    struct,
    transform,
    when,
)

from samefolk.functions.lines import (
    parse_csv_line,
    is_blank,
    parse_json_object,
    strip_bom,
)
from samefolk.runtime.frames import quoted
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join
from samefolk.sources import files, uploads
from samefolk.sources.store import Store
from samefolk.sources.uploads import FILE_KEY, LINE_KEY

_CORRUPT_RECORD_COLUMN = "_corrupt_record"


@dataclass(frozen=True)
class CheckedLines:
    """Valid ``records``, ``rejects``, and a ``report`` with per-file counts of both."""

    records: DataFrame
    rejects: DataFrame
    report: DataFrame

    def save(self, store: Store) -> CheckedLines:
        """Save the three tables in one commit, and read them back."""
        return CheckedLines(**store.save_all(**vars(self)))


def _build_file_report(validated: DataFrame, file_key: Sequence[str]) -> DataFrame:
    return validated.groupBy(*file_key).agg(
        count("*").alias("n_lines"),
        count_if("_is_header").alias("n_headers"),
        expr("count_if(NOT _is_header AND _reason IS NULL) AS n_records"),
        count("_reason").alias("n_rejects"),
    )


def _with_fields(lines: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Add ``format``, ``fields`` and ``names`` columns. Each is null if it cannot be parsed."""
    without_bom = when(expr("line_no = 0"), strip_bom("line_text"))
    file_format = uploads.file_format() if names is None else lit("csv")
    lines = lines.withColumns(
        {"text": coalesce(without_bom, "line_text"), "format": file_format}
    )
    text, file_format = col("text"), col("format")
    fields = when(file_format == "csv", parse_csv_line(text)).when(
        file_format == "txt", split(text, "\t")
    )
    if names is not None:
        lower_names = transform(lit(list(names)), lambda name: lower(name))
        return lines.withColumns(
            {"fields": fields, "names": lower_names, "_is_header": lit(False)}
        )

    lines = lines.withColumn(
        "_is_header", expr("line_no = 0 AND format IN ('csv', 'txt')")
    )
    headers = lines.filter(col("_is_header") & ~is_blank(text)).withColumn(
        "fields", fields
    )
    lines = lookup_join(lines, uploads.extract_headers(headers), FILE_KEY, "left")
    return lines.withColumn(
        "members", when(file_format == "json", parse_json_object(text))
    ).withColumns(
        {
            "fields": coalesce(fields, map_values("members")),
            "names": expr(
                "coalesce(names, transform(map_keys(members), name -> lower(name)))"
            ),
        }
    )


def validate_lines(
    lines: DataFrame, columns: Sequence[str], is_headerless: bool = False
) -> CheckedLines:
    """Parse ``columns`` from uploaded lines, rejecting lines that are not valid records.

    The file extension determines the format. Headerless files are all parsed as CSV with exactly
    these columns. Each reject keeps its original text and the first applicable ``reason`` among
    ``unsupported_type``, ``blank``, ``bad_json``, ``no_header``, ``bad_quoting``,
    ``too_few_fields`` and ``too_many_fields``; the last two also set ``n_fields`` and
    ``n_expected``.
    """
    n_fields = size("fields")
    n_expected = size("names")
    reason = (
        when(col("_is_header"), None)
        .when(~col("format").isin(*uploads.LINE_FORMATS), "unsupported_type")
        .when(is_blank("text"), "blank")
        .when(expr("format = 'json' AND fields IS NULL"), "bad_json")
        .when(isnull("names"), "no_header")
        .when(isnull("fields"), "bad_quoting")
        .when(n_fields < n_expected, "too_few_fields")
        .when(n_fields > n_expected, "too_many_fields")
    )
    parsed = _with_fields(lines, columns if is_headerless else None)
    parsed = parsed.select(
        "*", reason.alias("_reason"), uploads.column_positions(lit(list(columns)))
    )
    has_wrong_field_count = col("_reason").endswith("_fields")
    reject = struct(
        "line_text",
        col("_reason").alias("reason"),
        when(has_wrong_field_count, n_fields).alias("n_fields"),
        when(has_wrong_field_count, n_expected).alias("n_expected"),
    )
    is_record = isnull("_reason") & ~col("_is_header")
    validated = parsed.select(
        *(*LINE_KEY, "_is_header", "_reason"),
        when(isnotnull("_reason"), reject).alias("reject"),
        when(is_record, struct(*uploads.extract_fields(columns))).alias("record"),
    )
    validated = materialize(validated)
    return CheckedLines(
        validated.filter(is_record).select(*LINE_KEY, "record.*"),
        validated.filter("_reason IS NOT NULL").select(*LINE_KEY, "reject.*"),
        _build_file_report(validated, FILE_KEY),
    )


def _validate_multiline_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None
) -> CheckedLines:
    """Validate CSV whose values may contain line breaks, using Spark's corrupt record column."""
    options = {"multiLine": True, "header": columns is not None}
    header = files.read_csv(spark, path, **options).columns if columns else None
    names = header or files.headerless_columns()
    schema = ", ".join(
        f"{quoted(name)} string" for name in (*names, _CORRUPT_RECORD_COLUMN)
    )
    reader = spark.read.schema(schema).options(
        **files.CSV_OPTIONS, **options, enforceSchema=False
    )
    df = reader.csv(path, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
    # Spark only checks a record's field count when all columns are selected.
    validated = df.selectExpr(
        "_metadata.file_path AS file_name",
        f"struct({', '.join(map(quoted, names))}) AS record",
        f"{_CORRUPT_RECORD_COLUMN} AS line_text",
        f"if({_CORRUPT_RECORD_COLUMN} IS NULL, NULL, 'malformed') AS _reason",
        "false AS _is_header",
    )
    validated = materialize(validated)
    output_cols = [f"record.{quoted(name)}" for name in columns or names]
    return CheckedLines(
        validated.filter("_reason IS NULL").select("file_name", *output_cols),
        validated.selectExpr("file_name", "line_text", "_reason AS reason").dropna(),
        _build_file_report(validated, ["file_name"]),
    )


def read_checked(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    multi_line: bool = False,
) -> CheckedLines:
    """Run ``validate_lines`` on a file, directory or glob. ``file_name`` holds the full path.

    Without ``columns``, files are read as headerless CSV with an id and five attributes. With
    ``multi_line``, they are read as CSV whose values may contain line breaks. That mode validates
    whole records by field count: the only reason is ``malformed``, and rows have no ``line_no``.
    """
    if multi_line:
        return _validate_multiline_csv(spark, path, columns)
    lines = files.read_upload_lines(spark, 0, {0: path}, by_path=True)
    checked = validate_lines(lines, columns or files.headerless_columns(), not columns)
    return CheckedLines(
        *[df.drop("linkage_id", "party_id") for df in vars(checked).values()]
    )

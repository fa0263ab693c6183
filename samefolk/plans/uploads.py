"""Jobs that validate and parse the files uploaded by parties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_and, col, count, count_if, expr

from samefolk.operators.cleaning import standardize_elements
from samefolk.runtime.folders import new_folder_path
from samefolk.runtime.frames import create_params_df
from samefolk.runtime.scratch import scratch_scope
from samefolk.sources import files, uploads
from samefolk.sources.column_types import compatible_type_mask, type_name
from samefolk.sources.rejects import validate_lines
from samefolk.sources.store import Store
from samefolk.sources.tables import (
    ATTRIBUTES,
    CORE_ATTRIBUTES,
    read_table,
    study_records,
    upload_lines,
)
from samefolk.sources.uploads import FILE_KEY, LINE_KEY


def validate_uploads(
    spark: SparkSession, data_dir: str, max_bytes: int = uploads.MAX_UPLOAD_BYTES
) -> DataFrame:
    """Validate each uploaded file's size, type and header before ingestion."""
    validated_df = uploads.validate_files(
        read_table(spark, data_dir, "upload_lines"),
        read_table(spark, data_dir, "linkages"),
        max_bytes,
    )
    return validated_df.select(
        *FILE_KEY, "n_lines", "size_bytes", "missing_columns", "verdict"
    )


def read_mixed_format_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read CSV, tab-separated and JSON Lines uploads into one table.

    Saves ``refused_files`` (files in unsupported formats) and ``malformed_lines``.
    """
    lines_df = upload_lines(spark, data_dir)
    columns = (*CORE_ATTRIBUTES, "postcode")
    records_df, malformed_df = uploads.read_lines(lines_df, columns)
    unsupported_files_df = uploads.refused_files(lines_df)
    Store(spark, output_dir).save_all(
        refused_files=unsupported_files_df, malformed_lines=malformed_df
    )
    return records_df.select(
        *LINE_KEY, uploads.file_format().alias("file_format"), *columns
    )


def list_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each party's uploaded lines that can't be parsed as complete records, with reasons.

    Saves ``records``, ``rejects`` and a ``report`` that reconciles each file's line counts. To
    validate your own files, use ``samefolk.read_checked``.
    """
    with scratch_scope(spark):
        validation_result = validate_lines(upload_lines(spark, data_dir), ATTRIBUTES)
        return validation_result.save(Store(spark, output_dir)).rejects


def standardize_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map CSV uploads with differing column names, column order or extra columns to one schema."""
    parsed_df = uploads.parse_csv_lines(
        uploads.filter_by_format(upload_lines(spark, data_dir), "csv")
    )
    header_mapping_df = read_table(spark, data_dir, "spellings").filter(
        "kind = 'header'"
    )
    headers_df = standardize_elements(
        uploads.extract_headers(parsed_df), "names", header_mapping_df, FILE_KEY
    )
    return uploads.read_by_header(parsed_df, headers_df, ATTRIBUTES)


def infer_upload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each CSV column, and count the values that would lose leading zeros."""
    parsed_df = uploads.parse_csv_lines(
        uploads.filter_by_format(upload_lines(spark, data_dir), "csv")
    )
    field_exprs = [*FILE_KEY, "posexplode(fields) AS (place, value)"]
    column_stats_df = (
        uploads.data_lines(parsed_df)
        .selectExpr(*field_exprs)
        .filter("value != ''")
        .groupBy(*FILE_KEY, "place")
        .agg(
            bit_and(compatible_type_mask(col("value"))).alias("fits"),
            count("*").alias("n_values"),
            count_if(col("value").rlike(r"\A0\d+\z")).alias("n_leading_zero"),
        )
    )
    column_names_df = parsed_df.filter("line_no = 0").selectExpr(*field_exprs)
    return (
        column_names_df.join(column_stats_df, [*FILE_KEY, "place"], "left")
        .fillna(0)
        .select(
            *FILE_KEY,
            expr("place + 1 AS column_no"),
            expr("value AS column_name"),
            type_name("fits").alias("inferred_type"),
            "n_values",
            "n_leading_zero",
        )
    )


def read_headerless_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each labelled dataset to a new folder as headerless CSV and read it back by position.

    The folder is created in ``output_dir``, where the ``datasets`` table points to the latest one.
    """
    store = Store(spark, output_dir)
    folder = new_folder_path(spark, "datasets", store.root)
    files.write_headerless_datasets(
        study_records(spark, data_dir).select("origin", "entity_ref", *CORE_ATTRIBUTES),
        folder,
    )
    store.replace("datasets", create_params_df(spark, [[folder]], "folder string"))
    return files.read_headerless_folders(spark, folder)

"""Reading parties' datasets from files."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from samefolk.runtime.frames import union_all
from samefolk.runtime.scratch import materialize

# RFC 4180 CSV: quotes are escaped by doubling, and surrounding whitespace is part of the value.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = False, **options
) -> DataFrame:
    """Read CSV with a header, as strings unless ``infer_types``, which strips leading zeros."""
    defaults = {
        **CSV_OPTIONS,
        "header": True,
        "enforceSchema": False,
        "inferSchema": infer_types,
    }
    return spark.read.options(**{**defaults, **options}).csv(path)


def read_dataset(
    spark: SparkSession, path: str, infer_types: bool = False, **options
) -> DataFrame:
    """Read a file or directory, choosing the format by its extension (case-insensitive).

    Supports ``.csv``, ``.txt`` (tab-separated with a header), ``.json`` (one object per line) and
    ``.parquet``. Extra options are passed to Spark's reader.
    """
    extension = PurePosixPath(path).suffix.lower()
    if extension == ".csv":
        return read_csv(spark, path, infer_types, **options)
    if extension == ".txt":
        return read_csv(
            spark, path, infer_types, **{"sep": "\t", "quote": "", **options}
        )
    if extension == ".json":
        return spark.read.options(
            **{"primitivesAsString": not infer_types, **options}
        ).json(path)
    if extension == ".parquet":
        return spark.read.options(**options).parquet(path)
    raise ValueError(
        f"cannot read {path}: the extension must be .csv, .txt, .json or .parquet"
    )


def headerless_columns(n_attributes: int = 5) -> list[str]:
    """Return the column names for a headerless dataset: ``id``, ``a1``, ``a2`` and so on."""
    return ["id", *[f"a{i}" for i in range(1, n_attributes + 1)]]


def read_headerless_csv(
    spark: SparkSession, path: str, n_attributes: int = 5, **options
) -> DataFrame:
    """Read headerless CSV by position, as an id followed by string attributes.

    Pass ``multiLine=True`` if values contain line breaks; each file is then read by a single task.
    """
    schema = ", ".join(f"{name} string" for name in headerless_columns(n_attributes))
    return spark.read.schema(schema).options(**{**CSV_OPTIONS, **options}).csv(path)


def write_headerless_datasets(
    df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write all columns except ``origin`` as headerless CSV, partitioned by ``origin``."""
    writer = df.write.options(
        **CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=rows_per_file
    )
    writer.partitionBy("origin").csv(path, lineSep="\n")


def read_headerless_folders(
    spark: SparkSession, path: str, n_attributes: int = 5
) -> DataFrame:
    """Read the output of ``write_headerless_datasets``, with ``origin`` as the partition column."""
    df = read_headerless_csv(spark, path, n_attributes, multiLine=True, lineSep="\n")
    origin = col("origin") if "origin" in df.columns else lit(None)
    return df.select(
        origin.cast("int").alias("origin"), *headerless_columns(n_attributes)
    )


def read_upload_lines(
    spark: SparkSession,
    linkage_id: int,
    paths: Mapping[int, str],
    by_path: bool = False,
) -> DataFrame:
    """Read each party's uploaded text files (a file, directory or glob) as numbered lines.

    Large files are read in splits. Lines are numbered within each split, then offset by the line
    count of the preceding splits. Set ``by_path`` to identify files by full path when the same
    name appears in different directories.
    """
    file_name_col = "_metadata.file_path" if by_path else "_metadata.file_name"
    lines = union_all(
        spark.read.text(path).select(
            lit(party_id).cast("long").alias("party_id"),
            expr(f"url_decode(replace({file_name_col}, '+', '%2B')) AS file_name"),
            expr("_metadata.file_block_start AS split"),
            monotonically_increasing_id().alias("serial"),
            expr("value AS line_text"),
        )
        for party_id, path in paths.items()
    )
    lines = materialize(lines)
    split_keys = ["party_id", "file_name", "split"]
    running_total = F.sum("n").over(
        Window.partitionBy("party_id", "file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("n"), F.max("serial").alias("last"))
        .select(*split_keys, (running_total - 1 - col("last")).alias("shift"))
    )
    return lines.join(offsets, split_keys).selectExpr(
        f"{linkage_id:d}L AS linkage_id",
        "party_id",
        "file_name",
        "serial + shift AS line_no",
        "line_text",
    )

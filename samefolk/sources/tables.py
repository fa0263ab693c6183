"""Input tables for the built-in jobs, stored as one Parquet table per name in a data folder.

Operators identify a record by ``id`` and its source party or dataset by ``origin``. The
loaders below rename each table's columns accordingly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samefolk.runtime import folders

CORE_ATTRIBUTES = ("given_name", "family_name", "birth_date", "street", "town")
ATTRIBUTES = (*CORE_ATTRIBUTES, "postcode", "phone", "email")
IDENTITY_ATTRIBUTES = ("given_name", "family_name", "birth_date")
# Records are only ever matched within their linkage.
LINKAGE_KEY = ("linkage_id",)
PARTY_KEY = (*LINKAGE_KEY, "origin")
LEFT_DATASET = 1

_CORE_ATTRIBUTES_DDL = ", ".join(f"{name} string" for name in CORE_ATTRIBUTES)
_ATTRIBUTES_DDL = ", ".join(f"{name} string" for name in ATTRIBUTES)

SCHEMAS = {
    "linkages": (
        "linkage_id long, title string, created_by long, match_columns array<string>, "
        "created_at timestamp"
    ),
    "participants": (
        "participant_id long, linkage_id long, party_id long, accepted boolean, joined_at timestamp"
    ),
    "match_requests": "request_id long, linkage_id long, left_party long, created_at timestamp",
    "request_parties": "request_id long, party_id long",
    "upload_lines": (
        "linkage_id long, party_id long, file_name string, line_no long, line_text string"
    ),
    "party_records": (
        f"record_id long, linkage_id long, party_id long, {_ATTRIBUTES_DDL}, remarks string, "
        "updated_at timestamp"
    ),
    "record_changes": (
        "change_id long, record_id long, linkage_id long, party_id long, deleted boolean, "
        f"{_ATTRIBUTES_DDL}, changed_at timestamp, arrived_at timestamp"
    ),
    "study_records": f"record_id long, dataset int, entity_ref string, {_CORE_ATTRIBUTES_DDL}",
    "reviewed_pairs": "review_id long, left_id long, right_id long, is_match boolean",
    "later_verdicts": "review_id long, is_match boolean",
    "watchlist": f"entry_id long, {_CORE_ATTRIBUTES_DDL}, aliases array<string>, listed_at timestamp",
    "spellings": "kind string, spelling string, standard string",
    "citations": (
        "citation_id long, provider string, title string, authors array<string>, venue string, "
        "pub_year int"
    ),
    "part": (
        "p_partkey long, p_name string, p_brand string, p_type string, p_size int, "
        "p_retailprice double"
    ),
}

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 64 << 10


def read_table(
    spark: SparkSession, data_dir: str, name: str, repartition_by: str | None = None
) -> DataFrame:
    """Read a table with its declared schema.

    Matching multiplies rows before its first shuffle. If ``repartition_by`` is set, a table is
    repartitioned by that column, but only if it has too few files and row groups to use all cores.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if repartition_by is None:
        return df
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = folders.size_in_bytes(spark, path)
    n_partitions = min(n_cores, size_bytes // _MIN_TASK_BYTES)
    if len(df.inputFiles()) < n_partitions and size_bytes < n_cores * _ROW_GROUP_BYTES:
        return df.repartition(n_partitions, repartition_by)
    return df


def to_record_columns(df: DataFrame) -> DataFrame:
    """Rename a table's record and party columns to ``id`` and ``origin``."""
    return df.withColumnsRenamed(
        {"record_id": "id", "party_id": "origin", "dataset": "origin"}
    )


def to_table_columns(records: DataFrame) -> DataFrame:
    """Rename ``id`` and ``origin`` back to ``record_id`` and ``party_id``."""
    return records.withColumnsRenamed({"id": "record_id", "origin": "party_id"})


def party_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records that parties supplied to their linkages."""
    return to_record_columns(read_table(spark, data_dir, "party_records", "record_id"))


def study_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled datasets. Records with the same ``entity_ref`` are the same person."""
    return to_record_columns(read_table(spark, data_dir, "study_records", "record_id"))


def read_study_sides(
    spark: SparkSession, data_dir: str, right_dataset: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the left dataset and ``right_dataset``, which defaults to all other datasets."""
    records = study_records(spark, data_dir)
    right_filter = (
        f"origin != {LEFT_DATASET}"
        if right_dataset is None
        else f"origin = {right_dataset:d}"
    )
    return records.filter(f"origin = {LEFT_DATASET}"), records.filter(right_filter)


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all uploaded files."""
    return read_table(spark, data_dir, "upload_lines", "line_no")


def record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of inserts, updates and deletes for party records."""
    return to_record_columns(read_table(spark, data_dir, "record_changes"))

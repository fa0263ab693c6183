"""Jobs that clean and profile records before linkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators import cleaning
from samefolk.operators.partners import find_earlier_duplicates
from samefolk.operators.prepare import phonetic_encode
from samefolk.sources import saved
from samefolk.sources.store import Store
from samefolk.sources.tables import (
    ATTRIBUTES,
    CORE_ATTRIBUTES,
    LINKAGE_KEY,
    to_table_columns,
    party_records,
    read_table,
    study_records,
)


def phonetic_encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode names and towns with Soundex so that spelling variants compare equal."""
    columns = ("given_name", "family_name", "town")
    encoded = phonetic_encode(read_table(spark, data_dir, "party_records"), columns)
    return encoded.select("record_id", *columns).toDF(
        "record_id", "given_code", "family_code", "town_code"
    )


def entity_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a composite key from each record's match columns and use it to find exact duplicates."""
    signatures = cleaning.with_signatures(
        study_records(spark, data_dir), CORE_ATTRIBUTES
    )
    return to_table_columns(signatures).withColumnRenamed("n_origins", "n_datasets")


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize formatting, nicknames and street abbreviations, and null out placeholders."""
    columns = (*CORE_ATTRIBUTES, "phone", "email")
    records = party_records(spark, data_dir).select("id", *columns)
    spellings = read_table(spark, data_dir, "spellings")
    return to_table_columns(cleaning.clean_records(records, columns, spellings))


def profile_match_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each attribute's completeness and selectivity per party to help pick match columns."""
    return to_table_columns(
        cleaning.profile_columns(
            party_records(spark, data_dir), ATTRIBUTES, [*LINKAGE_KEY, "origin"]
        )
    )


def dedupe_within_party(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_columns: int = 4,
) -> DataFrame:
    """Identify duplicates within each party's data and save deduplicated snapshots."""
    records = party_records(spark, data_dir)
    store = Store(spark, output_dir)
    with store.transaction():
        duplicates = find_earlier_duplicates(
            records, CORE_ATTRIBUTES, min_columns, [*LINKAGE_KEY, "origin"]
        )
        saved_duplicates = store.save("duplicates", duplicates)
        saved.write_records(store, records.join(saved_duplicates, "id", "left_anti"))
    return to_table_columns(saved_duplicates)

"""Fuzzy matching jobs for records with similar but not identical values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, datediff, expr, lower

from samefolk.config import salt_or_default
from samefolk.functions.compare import (
    agreement_text,
    dice,
    jaccard,
    matching_columns,
    pair_column_names,
)
from samefolk.functions.parts import FIELD_PART_PATTERNS, extract_field_parts
from samefolk.functions.text import parse_iso_date
from samefolk.operators import minhash, pairs
from samefolk.operators.typos import typo_join
from samefolk.runtime.scratch import materialize
from samefolk.sources.store import Store, partition_filter, collect_partitions
from samefolk.sources.tables import (
    CORE_ATTRIBUTES,
    IDENTITY_ATTRIBUTES,
    LINKAGE_KEY,
    PARTY_KEY,
    party_records,
    read_table,
    read_study_sides,
)


def typo_tolerant_join(
    spark: SparkSession, data_dir: str, min_close_columns: int = 4
) -> DataFrame:
    """Find all matching pairs, ignoring case and allowing an edit distance of one per field."""
    lowercase_columns = {name: lower(name) for name in CORE_ATTRIBUTES}
    left, right = (
        side.withColumns(lowercase_columns)
        for side in read_study_sides(spark, data_dir)
    )
    return typo_join(left, right, CORE_ATTRIBUTES, min_close_columns)


def match_on_field_parts(
    spark: SparkSession, data_dir: str, min_parts: int = 12
) -> DataFrame:
    """Match each linkage creator's records to other parties' on 20 substrings of 8 attributes.

    This finds matches even when nearly every field has a small error. ``agreement`` has one digit
    per entry in ``functions.parts.FIELD_PART_PATTERNS``.
    """
    creators = collect_partitions(
        read_table(spark, data_dir, "linkages"), ["linkage_id", "created_by"]
    )
    records = materialize(
        party_records(spark, data_dir).select(*PARTY_KEY, "id", *extract_field_parts())
    )
    left = records.filter(partition_filter(PARTY_KEY, creators))
    right = records.filter(~partition_filter(PARTY_KEY, creators))
    return pairs.wide_similarity_join(
        left, right, list(FIELD_PART_PATTERNS), min_parts, LINKAGE_KEY
    ).select(
        *("linkage_id", "left_id", "right_id", "right_origin"),
        col("matching_columns").alias("matching_parts"),
        agreement_text("agreement", len(FIELD_PART_PATTERNS)).alias("agreement"),
    )


def swapped_name_matches(
    spark: SparkSession, data_dir: str, min_columns: int = 3
) -> DataFrame:
    """Find pairs that score higher when the given and family names are swapped."""
    name_columns = ("given_name", "family_name")
    matches = pairs.swapped_columns_join(
        *read_study_sides(spark, data_dir), CORE_ATTRIBUTES, name_columns, min_columns
    )
    return matches.select("left_id", "right_id", "plain_score", "swapped_score")


def sorted_neighbourhood_pairs(
    spark: SparkSession, data_dir: str, max_offset: int = 4
) -> DataFrame:
    """Generate cross-party pairs with a sliding window over name order instead of blocking."""
    records = party_records(spark, data_dir).filter("family_name IS NOT NULL")
    records = records.select(*LINKAGE_KEY, "origin", "id", *CORE_ATTRIBUTES)
    sort_keys = [
        lower("family_name"),
        lower("given_name").asc_nulls_last(),
        asc_nulls_last("birth_date"),
        "id",
    ]
    return (
        pairs.generate_neighbourhood_pairs(records, sort_keys, max_offset, LINKAGE_KEY)
        .filter("left_origin != right_origin")
        .select(
            expr("left_id AS first_id"),
            expr("right_id AS second_id"),
            "places_apart",
            matching_columns(*pair_column_names(CORE_ATTRIBUTES)).alias(
                "matching_columns"
            ),
        )
    )


def score_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match scores and per-field distances for ``reviewed_pairs`` to aid manual review."""
    records = party_records(spark, data_dir).select("id", *CORE_ATTRIBUTES)
    review_pairs = pairs.fetch_pairs(
        read_table(spark, data_dir, "reviewed_pairs"), records, records
    )
    birth_date_diff = datediff(
        parse_iso_date(col("left_birth_date")), parse_iso_date(col("right_birth_date"))
    )
    return pairs.score_pairs(review_pairs, CORE_ATTRIBUTES).select(
        "review_id",
        "matching_columns",
        "similarity",
        expr("levenshtein(left_given_name, right_given_name) AS given_distance"),
        expr("levenshtein(left_family_name, right_family_name) AS family_distance"),
        expr("levenshtein(left_street, right_street) AS street_distance"),
        F.abs(birth_date_diff).alias("days_apart"),
    )


def approx_fuzzy_join(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.7
) -> DataFrame:
    """Find similar records by the trigram Jaccard similarity of their concatenated attributes.

    Reported similarities are exact. The false negative rate is at most 2% for pairs exactly at
    ``min_similarity``, and much lower for more similar pairs.
    """
    text = concat_ws(" ", *CORE_ATTRIBUTES).alias("content")
    left, right = (
        side.select("id", text) for side in read_study_sides(spark, data_dir)
    )
    return minhash.similar_sets(
        left,
        right,
        jaccard,
        min_similarity,
        min_jaccard=min_similarity,
        tokenize=lambda content: minhash.gram_tokens(lower(content), 3),
    )


def private_fuzzy_linkage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str | None = None,
    min_similarity: float = 0.9,
    margin: float = 0.05,
) -> DataFrame:
    """Fuzzy-match two parties' names and birth dates using only salted Bloom filters.

    Saves each party's ``encodings``. Targets pairs with a bigram Dice similarity of at least
    ``min_similarity``. The encodings only approximate it, so the threshold is lowered by ``margin``.
    """
    left, right = read_study_sides(spark, data_dir, right_dataset=2)
    salt = salt_or_default(salt, output_dir)
    bloom_filter = minhash.bloom_encoding(
        lower(concat_ws(" ", *IDENTITY_ATTRIBUTES)), salt
    )
    encoded_records = (
        left.union(right)
        .dropna(subset=list(IDENTITY_ATTRIBUTES))
        .select("origin", "id", bloom_filter.alias("content"))
    )
    encodings = Store(spark, output_dir).save("encodings", encoded_records, ["origin"])
    matches = minhash.similar_sets(
        encodings.filter("origin = 1"),
        encodings.filter("origin = 2"),
        dice,
        round(min_similarity - margin, 9),
        min_jaccard=min_similarity / (2 - min_similarity),
    )
    return matches.withColumnRenamed("similarity", "est_similarity")

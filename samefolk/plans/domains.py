"""Domain-specific matching jobs for customers, watchlists, products and publications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from samefolk.functions.text import extract_digits, lower_and_trim
from samefolk.operators import citations
from samefolk.operators.partners import summarize_duplicates
from samefolk.operators.rules import match_by_rule_priority
from samefolk.sources.prepared import load_watchlist
from samefolk.sources.tables import (
    CORE_ATTRIBUTES,
    LINKAGE_KEY,
    to_table_columns,
    party_records,
    read_table,
)

# Match rules in descending priority. Each lists the columns that must all be equal.
CUSTOMER_RULES = {
    "email": ("email",),
    "phone": ("phone", "family_name"),
    "name_birth": ("given_name", "family_name", "birth_date"),
    "name_address": ("given_name", "family_name", "street", "town"),
}
PRODUCT_ATTRIBUTES = ("p_name", "p_brand", "p_type", "p_size", "p_retailprice")


def rule_cascade_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link customer records across parties using the highest-priority rule that matches."""
    normalized_cols = {
        **{name: lower_and_trim(name) for name in CORE_ATTRIBUTES},
        "phone": extract_digits("phone"),
        "email": when(col("email").contains("@"), lower_and_trim("email")),
    }
    return to_table_columns(
        match_by_rule_priority(
            party_records(spark, data_dir).withColumns(normalized_cols),
            CUSTOMER_RULES,
            LINKAGE_KEY,
        )
    )


def screen_watchlist(
    spark: SparkSession, data_dir: str, min_columns: int = 3
) -> DataFrame:
    """Screen all parties' records against the watchlist, including aliases."""
    return to_table_columns(
        load_watchlist(spark, data_dir, min_columns).screen(
            party_records(spark, data_dir), ["id"]
        )
    )


def dedupe_product_catalog(
    spark: SparkSession, data_dir: str, min_columns: int = 3
) -> DataFrame:
    """Find each product's most likely duplicate and count its matches."""
    # Blocking keys are strings, so normalize -0.0 to 0 and NaN to null first.
    price = expr("nanvl(if(p_retailprice = 0, 0, p_retailprice), NULL)")
    parts = read_table(spark, data_dir, "part", "p_partkey").withColumn(
        "p_retailprice", price
    )
    parts = parts.withColumnRenamed("p_partkey", "id")
    return parts.join(
        summarize_duplicates(parts, PRODUCT_ATTRIBUTES, min_columns), "id", "left"
    ).selectExpr(
        "id AS p_partkey",
        "coalesce(n_partners, 0) AS n_matches",
        "partner_id AS best_partkey",
        "matching_columns",
    )


def link_citations(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.8,
    max_year_gap: int = 1,
) -> DataFrame:
    """Link citations of the same publication across providers by title, author and year."""
    entries = read_table(spark, data_dir, "citations", "citation_id")
    return citations.link_titles(entries, min_similarity, max_year_gap)


def author_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate author names by clustering mentions that share co-authors."""
    return citations.cluster_authors(
        read_table(spark, data_dir, "citations", "citation_id")
    )

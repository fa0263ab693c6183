"""Prepared inputs shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators.prepare import select_linkage_match_values, positional_names
from samefolk.operators.retrieval import get_unvalidated_requests
from samefolk.operators.rules import Watchlist
from samefolk.sources.tables import (
    ATTRIBUTES,
    CORE_ATTRIBUTES,
    party_records,
    read_table,
)

MATCH_COLUMNS = positional_names(5)


def read_match_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of linkages with five match columns, exposed as ``c1`` to ``c5``."""
    records = party_records(spark, data_dir)
    linkages = read_table(spark, data_dir, "linkages")
    return select_linkage_match_values(
        records, linkages, ATTRIBUTES, len(MATCH_COLUMNS)
    )


def read_submitted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all requests with their right-side parties, without validating them."""
    requests = read_table(spark, data_dir, "match_requests")
    return get_unvalidated_requests(
        requests, read_table(spark, data_dir, "request_parties")
    )


def load_watchlist(
    spark: SparkSession, data_dir: str, min_columns: int = 3
) -> Watchlist:
    """Load the watchlist, treating aliases as alternative family names."""
    entries = read_table(spark, data_dir, "watchlist")
    return Watchlist(entries, CORE_ATTRIBUTES, "family_name", min_columns)

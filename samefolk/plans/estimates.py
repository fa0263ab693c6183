"""Low-cost estimates to run before building an index or exchanging records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators import estimates
from samefolk.operators.blocking import DEFAULT_WIDTH
from samefolk.sources.store import Store
from samefolk.sources.tables import (
    ATTRIBUTES,
    CORE_ATTRIBUTES,
    IDENTITY_ATTRIBUTES,
    LINKAGE_KEY,
    to_table_columns,
    party_records,
    read_study_sides,
)


def approx_distinct_keys(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Estimate the distinct key count per blocking pass, to size an index before building it."""
    return estimates.estimate_distinct_keys(
        party_records(spark, data_dir), CORE_ATTRIBUTES, width, LINKAGE_KEY
    )


def approx_party_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save compact ``sketches`` and use them to estimate the people shared by each party pair."""
    sketches = estimates.build_identity_sketches(
        party_records(spark, data_dir), IDENTITY_ATTRIBUTES, LINKAGE_KEY
    )
    return to_table_columns(
        estimates.estimate_sketch_overlaps(
            Store(spark, output_dir).save("sketches", sketches), LINKAGE_KEY
        )
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find high-frequency values and placeholders that would cause oversized blocks."""
    return estimates.find_frequent_values(
        party_records(spark, data_dir), ATTRIBUTES, min_share
    )


def estimate_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the candidate pair count for every blocking key of one or two attributes."""
    return estimates.estimate_blocking_costs(
        *read_study_sides(spark, data_dir), CORE_ATTRIBUTES, widths=(1, 2)
    )

"""Reports on how party records are distributed across blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators import index_reports
from samefolk.operators.blocking import build_index_from_records, add_blocking_keys
from samefolk.sources.tables import (
    CORE_ATTRIBUTES,
    LINKAGE_KEY,
    to_table_columns,
    party_records,
)


def unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with no cross-party match and the reason, such as too many nulls."""
    unmatched = index_reports.find_unmatched_records(
        party_records(spark, data_dir), CORE_ATTRIBUTES, LINKAGE_KEY
    )
    return to_table_columns(unmatched).select(
        "record_id", "linkage_id", "party_id", "reason"
    )


def party_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each party's records matched by each other party in its linkage."""
    records = party_records(spark, data_dir)
    index = build_index_from_records(records, CORE_ATTRIBUTES, LINKAGE_KEY)
    return to_table_columns(
        index_reports.compute_party_overlap(records, index, LINKAGE_KEY)
    )


def block_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report index size and candidate pair counts per linkage and blocking pass."""
    return index_reports.profile_block_sizes(
        party_records(spark, data_dir), CORE_ATTRIBUTES, LINKAGE_KEY
    )


def hot_blocks(spark: SparkSession, data_dir: str, n_blocks: int = 20) -> DataFrame:
    """Return each linkage's largest blocks, to find placeholders and nulls causing false matches."""
    keyed_records = add_blocking_keys(
        party_records(spark, data_dir), CORE_ATTRIBUTES, key_mode="compat"
    )
    return index_reports.get_largest_blocks(keyed_records, LINKAGE_KEY, n_blocks)


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that match another party only because of ``compat`` key collisions."""
    collisions = index_reports.find_key_collisions(
        party_records(spark, data_dir), CORE_ATTRIBUTES, LINKAGE_KEY
    )
    return to_table_columns(collisions).select(
        "record_id", "linkage_id", "pass_ids", "n_null"
    )

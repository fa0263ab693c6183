"""Bucket assignment. A bucket is a left record plus the right records assigned to it.

An *assignment* is a row with the columns ``left_id``, ``right_origin``, ``right_id``,
``matching_columns`` and ``similarity``.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from samefolk.config import MatchingConfig
from samefolk.operators.blocking import MAX_COLUMNS, MAX_PASSES
from samefolk.operators.pairs import similarity_join
from samefolk.operators.partners import partner_summary
from samefolk.operators.prepare import phonetic_encode
from samefolk.runtime.frames import quoted
from samefolk.runtime.scratch import materialize

ASSIGNMENT_COLUMNS = (
    "left_id",
    "right_origin",
    "right_id",
    "matching_columns",
    "similarity",
)


def encode_sides(
    left: DataFrame, right: DataFrame, columns: Sequence[str], config: MatchingConfig
) -> tuple[DataFrame, DataFrame]:
    """Apply the phonetic encoding specified by ``config`` to both sides."""
    encoded_cols = config.encoded_columns(columns)
    return phonetic_encode(left, encoded_cols), phonetic_encode(right, encoded_cols)


def _best_matches_from_pairs(
    right: DataFrame, left: DataFrame, columns: Sequence[str], min_score: int
) -> DataFrame:
    """Find each right record's best match in tables too wide for ``partner_summary``.

    Left records are deduplicated before the join, so identical records are paired only once.
    """
    deduped = left.groupBy("origin", *map(quoted, columns))
    deduped = materialize(
        deduped.agg(F.min("id").alias("id"), count("*").alias("_copies"))
    )
    matches_by_score = (
        similarity_join(deduped, right, columns, min_score)
        .groupBy(
            expr("right_id AS id"), expr("right_origin AS origin"), "matching_columns"
        )
        .agg(
            F.min("left_id").alias("partner_id"), F.sum("left__copies").alias("n_tied")
        )
    )
    best_match = expr("max(struct(matching_columns, partner_id, n_tied)) AS best")
    return (
        matches_by_score.groupBy("id", "origin")
        .agg(best_match)
        .select("id", "origin", "best.*")
    )


def assign_best(
    left: DataFrame, right: DataFrame, columns: Sequence[str], min_score: int
) -> DataFrame:
    """Assign each right record to its highest-scoring left record.

    Ties are broken by the smallest id, and ``n_tied`` counts the tied left records.
    """
    n_keys = sum(
        comb(len(columns), width) for width in range(min_score, len(columns) + 1)
    )
    is_wide = len(columns) > MAX_COLUMNS or n_keys > MAX_PASSES
    find_best_matches = _best_matches_from_pairs if is_wide else partner_summary
    return find_best_matches(right, left, columns, min_score).selectExpr(
        "partner_id AS left_id",
        "origin AS right_origin",
        "id AS right_id",
        "matching_columns",
        f"matching_columns / {len(columns)} AS similarity",
        "n_tied",
    )


def assign_all(
    left: DataFrame, right: DataFrame, columns: Sequence[str], min_score: int
) -> DataFrame:
    """Assign each right record to every left record it matches on ``min_score`` or more columns."""
    return similarity_join(left, right, columns, min_score).select(*ASSIGNMENT_COLUMNS)


def assign(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    config: MatchingConfig,
    with_ties: bool = False,
) -> DataFrame:
    """Compute assignments according to ``config``. ``with_ties`` keeps ``n_tied``, if present."""
    strategy = assign_best if config.strategy == "max_similarity" else assign_all
    left, right = encode_sides(left, right, columns, config)
    assignments = strategy(left, right, columns, config.min_score(len(columns)))
    return assignments if with_ties else assignments.select(*ASSIGNMENT_COLUMNS)


def build_buckets(
    assignments: DataFrame, left_origin: int, n_columns: int, *extra_aggs: Column
) -> DataFrame:
    """Return one row per left record with assignments, listing it and its right records.

    ``members`` holds each record's id and origin; ``assigned_entities`` holds the ids in ascending
    order. Pass additional aggregates over a bucket's assignments as ``extra_aggs``.
    """
    right_member = "struct(right_id AS id, right_origin AS origin)"
    buckets = assignments.groupBy(col("left_id").alias("bucket_id")).agg(
        expr(f"collect_list({right_member}) AS members"),
        expr("count(*) + 1 AS bucket_size"),
        expr(f"avg(matching_columns) / {n_columns} AS avg_similarity"),
        *extra_aggs,
    )
    left_member = f"array(struct(bucket_id AS id, {left_origin:d} AS origin))"
    return buckets.withColumn(
        "members", expr(f"sort_array(concat(members, {left_member}))")
    ).selectExpr(
        "bucket_id",
        "members.id AS assigned_entities",
        "sort_array(array_distinct(members.origin)) AS origins",
        "* EXCEPT (bucket_id)",
    )


def summarize_buckets(assignments: DataFrame, n_columns: int) -> DataFrame:
    """Compute ``bucket_size`` and ``avg_similarity`` per bucket without collecting its members."""
    return assignments.groupBy(col("left_id").alias("bucket_id")).agg(
        expr("count(*) + 1 AS bucket_size"),
        expr(f"avg(matching_columns) / {n_columns} AS avg_similarity"),
    )


def bucket_sizes(
    left: DataFrame, right: DataFrame, columns: Sequence[str], config: MatchingConfig
) -> DataFrame:
    """Compute ``bucket_size`` and ``avg_similarity`` without enumerating pairs or members."""
    if config.strategy != "threshold":
        return summarize_buckets(assign(left, right, columns, config), len(columns))
    left, right = encode_sides(left, right, columns, config)
    return partner_summary(
        left, right, columns, config.min_score(len(columns))
    ).selectExpr(
        "id AS bucket_id",
        "n_partners + 1 AS bucket_size",
        f"total_score / n_partners / {len(columns)} AS avg_similarity",
    )


def bucket_statistics(buckets: DataFrame) -> DataFrame:
    """Return a single row with the bucket count, size statistics and mean similarity."""
    return buckets.selectExpr(
        "count(*) AS n_buckets",
        "min(bucket_size) AS min_size",
        "max(bucket_size) AS max_size",
        "avg(bucket_size) AS mean_size",
        "double(avg(CAST(avg_similarity AS decimal(18, 17)))) AS mean_similarity",
    )


def cross_dataset_statistics(
    assignments: DataFrame, n_columns: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate pair and left record counts, mean similarity and ``extra_aggs`` by right origin."""
    return assignments.groupBy("right_origin").agg(
        count("*").alias("n_pairs"),
        count_distinct("left_id").alias("n_left"),
        expr(f"avg(matching_columns) / {n_columns} AS avg_similarity"),
        *extra_aggs,
    )


def overlap_patterns(assignments: DataFrame, left: DataFrame) -> DataFrame:
    """Return the count and share of left records for each exact set of matched right origins."""
    matched_origins = assignments.select("left_id", "right_origin").union(
        left.selectExpr("id", "NULL")
    )
    patterns = (
        matched_origins.groupBy("left_id")
        .agg(expr("array_join(sort_array(collect_set(right_origin)), ',') AS found_in"))
        .groupBy("found_in")
        .agg(count("*").alias("n_left"))
    )
    return patterns.withColumn(
        "left_share", col("n_left") / left.select(count("*")).scalar()
    )

"""Entity resolution jobs that score the first labelled dataset against the others."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from samefolk import api
from samefolk.config import BALANCED_PRESET, PRESETS, STRATEGIES, MatchingConfig
from samefolk.functions.compare import agreement_text
from samefolk.operators import buckets, pairs
from samefolk.operators.partners import find_top_partners
from samefolk.operators.patterns import agreement_patterns
from samefolk.operators.prepare import assign_ids
from samefolk.runtime.frames import union_all
from samefolk.runtime.scratch import materialize, scratch_scope
from samefolk.runtime.skew import lookup_join, with_group_aggregates
from samefolk.sources.store import Store
from samefolk.sources.tables import (
    CORE_ATTRIBUTES,
    LEFT_DATASET,
    study_records,
    read_study_sides,
)

N_COLUMNS = len(CORE_ATTRIBUTES)


def resolve_entities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: MatchingConfig = BALANCED_PRESET,
) -> DataFrame:
    """Match records by phonetic encoding and similarity, and group them into one bucket per entity.

    Saves ``assignments``, ``buckets`` and ``metrics``.
    """
    left, right = read_study_sides(spark, data_dir)
    with scratch_scope(spark):
        resolution = api.resolve_records(
            left, right, CORE_ATTRIBUTES, config, LEFT_DATASET
        )
        return resolution.save(Store(spark, output_dir)).buckets.drop("members")


def resolve_without_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.6,
    min_columns: int = 3,
) -> DataFrame:
    """Match datasets with duplicate or missing identifiers, generating a surrogate id per row.

    Each row includes its assigned bucket, if any. ``bucket_ref`` is that bucket's source
    identifier, or null if several buckets tie for the best score. Saves ``records``,
    ``assignments``, ``buckets`` and ``metrics``. For your own tables, use
    ``samefolk.resolve_entities`` with ``generate_ids``.
    """
    config = MatchingConfig(threshold, min_columns)
    with scratch_scope(spark):
        records = assign_ids(study_records(spark, data_dir).drop("id"))
        sides = (records.filter(f"origin {op} {LEFT_DATASET}") for op in ("=", "!="))
        resolution = api.resolve_records(*sides, CORE_ATTRIBUTES, config, LEFT_DATASET)
        resolution = replace(resolution, records=records).save(Store(spark, output_dir))
    entity_refs = resolution.records.selectExpr(
        "id AS left_id", "entity_ref AS left_ref"
    )
    assignments = lookup_join(resolution.assignments, entity_refs, ["left_id"])
    return resolution.records.join(
        assignments, expr("id = right_id"), "left"
    ).selectExpr(
        "id AS row_id",
        "origin AS dataset",
        "entity_ref",
        *CORE_ATTRIBUTES,
        "left_id AS bucket_id",
        "if(n_tied = 1, left_ref, NULL) AS bucket_ref",
        "matching_columns",
        "coalesce(n_tied, 0) AS n_tied",
    )


def threshold_buckets(
    spark: SparkSession, data_dir: str, config: MatchingConfig = BALANCED_PRESET
) -> DataFrame:
    """Build overlapping buckets from every qualifying pair, and count the shared members."""
    config = replace(config, strategy="threshold")
    assignments = materialize(
        buckets.assign(*read_study_sides(spark, data_dir), CORE_ATTRIBUTES, config)
    )
    assignments = with_group_aggregates(
        assignments, ["right_id"], "left_id", n_buckets=count("*")
    )
    shared_count = expr("count_if(n_buckets > 1) AS n_shared")
    return buckets.build_buckets(
        assignments, LEFT_DATASET, N_COLUMNS, shared_count
    ).drop("members", "origins")


def bucket_statistics(
    spark: SparkSession, data_dir: str, config: MatchingConfig = BALANCED_PRESET
) -> DataFrame:
    """Summarize bucket count, size and similarity for each assignment strategy."""
    left, right = read_study_sides(spark, data_dir)

    def compute_strategy_stats(strategy: str) -> DataFrame:
        sizes = buckets.bucket_sizes(
            left, right, CORE_ATTRIBUTES, replace(config, strategy=strategy)
        )
        return buckets.bucket_statistics(sizes).select(
            lit(strategy).alias("strategy"), "*"
        )

    return union_all(map(compute_strategy_stats, STRATEGIES))


def dataset_overlap_patterns(
    spark: SparkSession, data_dir: str, config: MatchingConfig = BALANCED_PRESET
) -> DataFrame:
    """Count left records by the exact set of other datasets in which they have a match."""
    left, right = read_study_sides(spark, data_dir)
    return buckets.overlap_patterns(
        buckets.assign(left, right, CORE_ATTRIBUTES, config), left
    )


def all_pairs_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all left-right pairs by agreement pattern without computing the cross join."""
    patterns = agreement_patterns(
        *read_study_sides(spark, data_dir), CORE_ATTRIBUTES, by_origin=True
    )
    return patterns.select(
        expr("origin AS dataset"),
        agreement_text("agreement", N_COLUMNS).alias("agreement"),
        expr("bit_count(agreement) AS matching_columns"),
        expr(f"bit_count(agreement) / {N_COLUMNS} AS similarity"),
        expr("bigint(n_pairs) AS n_pairs"),
    )


def similarity_join(
    spark: SparkSession, data_dir: str, threshold: float = 0.6, min_columns: int = 3
) -> DataFrame:
    """Return all pairs that meet ``threshold`` and ``min_columns``, without phonetic encoding."""
    min_score = MatchingConfig(threshold, min_columns).min_score(N_COLUMNS)
    matches = pairs.similarity_join(
        *read_study_sides(spark, data_dir), CORE_ATTRIBUTES, min_score
    )
    return matches.select(
        "left_id", "right_id", "right_origin", "matching_columns", "similarity"
    )


def assign_best_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each right record to its best bucket using the liberal preset, and count ties."""
    left, right = read_study_sides(spark, data_dir)
    best_matches = buckets.assign_best(
        left, right, CORE_ATTRIBUTES, PRESETS["liberal"].min_score(N_COLUMNS)
    )
    return (
        right.selectExpr("id AS right_id")
        .join(best_matches, "right_id", "left")
        .selectExpr(
            "right_id",
            "left_id AS bucket_id",
            "matching_columns",
            "coalesce(n_tied, 0) AS n_tied",
        )
    )


def top_candidates(
    spark: SparkSession, data_dir: str, n_candidates: int = 3, min_columns: int = 2
) -> DataFrame:
    """Return each left record's top candidates in every other dataset for manual review."""
    ranked = find_top_partners(
        *read_study_sides(spark, data_dir), CORE_ATTRIBUTES, min_columns, n_candidates
    )
    return ranked.selectExpr(
        "id AS left_id",
        "partner_origin AS right_origin",
        "candidate_rank",
        "partner_id AS right_id",
        "matching_columns",
    )


def frequency_weighted_scores(
    spark: SparkSession, data_dir: str, min_columns: int = 3
) -> DataFrame:
    """Weight matches by inverse value frequency, so agreement on rare values scores higher."""
    left, right = read_study_sides(spark, data_dir)
    matches = pairs.similarity_join(left, right, CORE_ATTRIBUTES, min_columns)
    return pairs.add_frequency_weights(matches, left.union(right), CORE_ATTRIBUTES)

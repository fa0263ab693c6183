"""Evaluate matches against ground truth: records with equal non-null ``entity_ref`` truly match."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from samefolk.config import MatchingConfig
from samefolk.functions.compare import agreement_mask, pair_column_names
from samefolk.functions.metrics import quality_metrics
from samefolk.operators.buckets import assign, cross_dataset_statistics
from samefolk.operators.pairs import score_pairs
from samefolk.operators.partners import union_sides
from samefolk.operators.patterns import agreement_patterns
from samefolk.runtime.frames import (
    sum_metrics,
    cross_join_params,
    prefix_columns,
    create_params_df,
    union_all,
)
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import lookup_join, tiled_join

LABEL = "entity_ref"
# Entities with more true pairs than this are counted by key instead of enumerating their pairs.
PAIRS_PER_ENTITY = 1_000


def _labelled(records: DataFrame) -> DataFrame:
    return records.filter(f"{LABEL} IS NOT NULL")


def ground_truth(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all true pairs by joining the two sides on the label."""
    return tiled_join(
        prefix_columns(_labelled(left), "left_", [LABEL]),
        prefix_columns(_labelled(right), "right_", [LABEL]),
        [LABEL],
    )


def count_true_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the true pairs per ``right_origin``, as ``ground_truth``."""
    left_counts = _labelled(left).groupBy(LABEL).agg(count("*").alias("n_left"))
    right_counts = right.groupBy(LABEL, col("origin").alias("right_origin")).count()
    pair_count = expr("coalesce(sum(n_left * count), 0) AS ground_truth")
    return (
        right_counts.join(left_counts, LABEL, "left")
        .groupBy("right_origin")
        .agg(pair_count)
    )


def count_true_pairs_by_pattern(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the true pairs per ``agreement`` mask."""
    left, right = _labelled(left), _labelled(right)
    skewed_labels = materialize(
        union_sides(left, right, [LABEL])
        .groupBy(LABEL)
        .agg(expr("double(count_if(is_left)) * count_if(NOT is_left) AS n"))
        .filter(f"n > {PAIRS_PER_ENTITY}")
    )
    partial_counts = []
    if not skewed_labels.isEmpty():
        skewed_sides = [
            lookup_join(side, skewed_labels, [LABEL], "left_semi")
            for side in (left, right)
        ]
        partial_counts.append(agreement_patterns(*skewed_sides, columns, [LABEL]))
        left, right = [
            lookup_join(side, skewed_labels, [LABEL], "left_anti")
            for side in (left, right)
        ]
    pairs = prefix_columns(left, "left_", [LABEL]).join(
        prefix_columns(right, "right_", [LABEL]), LABEL
    )
    partial_counts.append(
        pairs.select(
            agreement_mask(*pair_column_names(columns)).alias("agreement"),
            lit(1).alias("n_pairs"),
        )
    )
    return sum_metrics(partial_counts, ["agreement"])


def label_assignments(
    assignments: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Add ``is_true`` to assignments. It is null when either record has no label."""
    left_labels = left.selectExpr("id AS left_id", f"{LABEL} AS left_label")
    right_labels = right.selectExpr(
        "origin AS right_origin", "id AS right_id", f"{LABEL} AS right_label"
    )
    labelled = lookup_join(
        assignments.join(right_labels, ["right_origin", "right_id"]),
        left_labels,
        ["left_id"],
    )
    return labelled.selectExpr(
        *assignments.columns, "left_label = right_label AS is_true"
    )


def compute_confusion_counts(
    assignments: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Return one row with the ``ground_truth``, ``tp``, ``fp``, ``fn`` and bucket counts."""
    buckets = (
        label_assignments(assignments, left, right)
        .groupBy("left_id")
        .agg(count("*").alias("n_pairs"), count_if("is_true").alias("tp"))
    )
    predicted_counts = buckets.selectExpr("n_pairs", "tp", "1 AS n_buckets")
    return sum_metrics(
        [predicted_counts, count_true_pairs(left, right).select("ground_truth")]
    ).selectExpr(
        "ground_truth",
        "tp",
        "n_pairs - tp AS fp",
        "ground_truth - tp AS fn",
        "n_buckets",
    )


def evaluate(assignments: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the output of ``compute_confusion_counts`` with precision, recall and F1."""
    counts = compute_confusion_counts(assignments, left, right)
    return counts.select(
        "ground_truth", "tp", "fp", "fn", *quality_metrics(), "n_buckets"
    )


def evaluate_by_origin(
    assignments: DataFrame, left: DataFrame, right: DataFrame, n_columns: int
) -> DataFrame:
    """Return match statistics and quality per right origin (as a string), plus an ``all`` total."""

    def add_overall_rows(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "right_origin", expr("explode(array(string(right_origin), 'all'))")
        )

    labelled = add_overall_rows(label_assignments(assignments, left, right))
    match_stats = cross_dataset_statistics(
        labelled, n_columns, count_if("is_true").alias("tp")
    )
    overall_row = create_params_df(left.sparkSession, [["all"]], "right_origin string")
    true_counts = add_overall_rows(count_true_pairs(left, right))
    return sum_metrics(
        [overall_row, match_stats, true_counts], ["right_origin"]
    ).select(
        col("right_origin").alias("origin"),
        *("n_pairs", "n_left", "tp", "ground_truth", "avg_similarity"),
        *quality_metrics(found="n_pairs", true="ground_truth"),
    )


def compare_presets(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    presets: Mapping[str, MatchingConfig],
) -> DataFrame:
    """Compute quality metrics for each preset from a single matching run with the loosest one.

    A stricter preset keeps exactly the assignments from that run that reach its minimum score.
    Presets may therefore differ only in ``threshold`` and ``min_columns``.
    """
    min_scores = {
        name: config.min_score(len(columns)) for name, config in presets.items()
    }
    loosest = presets[min(min_scores, key=min_scores.get)]
    overrides = {"threshold": loosest.threshold, "min_columns": loosest.min_columns}
    if any(replace(config, **overrides) != loosest for config in presets.values()):
        raise ValueError("presets may differ in threshold and min_columns only")

    predicted_counts = (
        label_assignments(assign(left, right, columns, loosest), left, right)
        .groupBy("matching_columns")
        .agg(count("*").alias("n_pairs"), count_if("is_true").alias("tp"))
    )
    true_counts = sum_metrics([count_true_pairs(left, right).select("ground_truth")])
    preset_rows = [
        (name, c.threshold, c.min_columns, min_scores[name])
        for name, c in presets.items()
    ]
    preset_cols = ["preset", "threshold", "min_columns"]
    preset_counts = (
        cross_join_params(
            union_all([predicted_counts, true_counts]),
            preset_rows,
            "preset string, threshold double, min_columns int, min_score int",
        )
        .filter("ground_truth IS NOT NULL OR matching_columns >= min_score")
        .select(*preset_cols, "n_pairs", "tp", "ground_truth")
    )
    return (
        sum_metrics([preset_counts], preset_cols)
        .selectExpr(*preset_cols, "tp", "n_pairs - tp AS fp", "ground_truth - tp AS fn")
        .select("*", *quality_metrics())
    )


def explain_errors(
    assignments: DataFrame,
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    min_score: int,
) -> DataFrame:
    """Return every false positive and false negative pair with its ``error_kind``.

    ``left`` and ``right`` must contain the values that were compared.
    """
    pair_keys = ["left_id", "right_origin", "right_id"]
    true_pairs = score_pairs(ground_truth(left, right), columns).selectExpr(
        *pair_keys, "matching_columns AS true_score"
    )
    error_kind_sql = f"""CASE WHEN true_score < {min_score} THEN 'below_threshold'
                    WHEN true_score IS NOT NULL THEN 'outscored'
                    WHEN is_true IS NULL THEN 'unlabelled'
                    ELSE 'false_match' END AS error_kind"""
    return (
        label_assignments(assignments, left, right)
        .join(true_pairs, pair_keys, "full")
        .filter("matching_columns IS NULL OR true_score IS NULL")
        .selectExpr(
            *pair_keys,
            error_kind_sql,
            "coalesce(matching_columns, true_score) AS matching_columns",
        )
    )

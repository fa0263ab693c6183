"""Tuning of match thresholds and blocking passes from exact counts of all pairs and true pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from samefolk.functions.metrics import quality_metrics, ratio
from samefolk.operators.blocking import pass_masks_for_widths
from samefolk.operators.evaluation import count_true_pairs_by_pattern
from samefolk.operators.patterns import (
    agreement_patterns,
    collect_patterns,
    count_pairs_per_pass,
)
from samefolk.runtime.frames import sum_metrics, cross_join_params, create_params_df


def sweep_thresholds(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute match quality metrics for each possible ``min_columns`` threshold."""
    threshold_params = [[n] for n in range(1, len(columns) + 1)], "min_columns int"
    accepted_sql = "if(bit_count(agreement) >= min_columns, n_pairs, 0)"
    all_patterns = cross_join_params(
        agreement_patterns(left, right, columns), *threshold_params
    )
    true_patterns = cross_join_params(
        count_true_pairs_by_pattern(left, right, columns), *threshold_params
    )
    counts = [
        create_params_df(left.sparkSession, *threshold_params),
        all_patterns.selectExpr("min_columns", f"{accepted_sql} AS found"),
        true_patterns.selectExpr(
            "min_columns", f"{accepted_sql} AS correct", "n_pairs AS truth"
        ),
    ]
    return sum_metrics(counts, ["min_columns"]).select(
        "min_columns",
        expr("bigint(found) AS n_pairs"),
        expr("bigint(correct) AS tp"),
        *quality_metrics("correct", "found", "truth"),
    )


def evaluate_passes(
    left: DataFrame, right: DataFrame, columns: Sequence[str], width: int
) -> DataFrame:
    """Count each blocking pass's candidate pairs, true pairs, and true pairs no other pass finds."""
    masks = pass_masks_for_widths(len(columns), width)
    pass_params = list(enumerate(masks)), "pass_id int, mask int"
    # Mask 0 has no blocking columns, so it gives the total number of pairs.
    candidate_counts = cross_join_params(
        count_pairs_per_pass(left, right, columns, [0, *masks]), *pass_params
    ).selectExpr(
        "pass_id",
        "if(pass_mask = mask, n_pairs, 0) AS found",
        "if(pass_mask = 0, n_pairs, 0) AS total",
    )
    true_counts = cross_join_params(
        count_true_pairs_by_pattern(left, right, columns), *pass_params
    ).selectExpr(
        "pass_id",
        "if(agreement & mask = mask, n_pairs, 0) AS correct",
        "if(agreement = mask, n_pairs, 0) AS unshared",
        "n_pairs AS truth",
    )
    return sum_metrics(
        [
            create_params_df(left.sparkSession, *pass_params),
            candidate_counts,
            true_counts,
        ],
        ["pass_id"],
    ).select(
        "pass_id",
        expr("bigint(found) AS n_candidates"),
        expr("bigint(correct) AS n_true"),
        expr("bigint(unshared) AS n_only_here"),
        ratio("correct", "found").alias("pair_quality"),
        ratio("correct", "truth").alias("pair_completeness"),
        ratio("found", "total").alias("compared_share"),
    )


def rank_passes(
    left: DataFrame, right: DataFrame, columns: Sequence[str], width: int
) -> DataFrame:
    """Rank blocking passes greedily by the number of additional true pairs each one covers."""
    uncovered = collect_patterns(count_true_pairs_by_pattern(left, right, columns))
    n_true_pairs = sum(uncovered.values())
    remaining_passes = dict(enumerate(pass_masks_for_widths(len(columns), width)))
    ranking = []
    while remaining_passes:
        gains = {
            pass_id: sum(
                n for agreement, n in uncovered.items() if agreement & mask == mask
            )
            for pass_id, mask in remaining_passes.items()
        }
        best_pass_id = max(gains, key=gains.get)
        mask = remaining_passes.pop(best_pass_id)
        uncovered = {
            agreement: n
            for agreement, n in uncovered.items()
            if agreement & mask != mask
        }
        recall = (
            (n_true_pairs - sum(uncovered.values())) / n_true_pairs
            if n_true_pairs
            else 0.0
        )
        ranking.append((len(ranking) + 1, best_pass_id, gains[best_pass_id], recall))
    return create_params_df(
        left.sparkSession,
        ranking,
        "pick_no int, pass_id int, new_pairs long, recall double",
    )

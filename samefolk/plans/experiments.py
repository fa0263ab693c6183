"""Jobs that evaluate score-based matching and blocking against the labelled datasets."""

from __future__ import annotations

import logging
import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from samefolk import api
from samefolk.config import BALANCED_PRESET, PRESETS, MatchingConfig
from samefolk.operators import evaluation, tuning
from samefolk.operators.blocking import DEFAULT_WIDTH
from samefolk.operators.buckets import assign, encode_sides, summarize_buckets
from samefolk.operators.pairs import score_pairs
from samefolk.operators.prepare import sample_records
from samefolk.runtime.frames import sum_metrics, create_params_df
from samefolk.runtime.scratch import scratch_scope
from samefolk.sources.store import Store
from samefolk.sources.tables import CORE_ATTRIBUTES, LEFT_DATASET, read_study_sides

log = logging.getLogger(__name__)


def two_dataset_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    right_dataset: int = 2,
    config: MatchingConfig = BALANCED_PRESET,
) -> DataFrame:
    """Match the full first dataset against ``right_dataset`` and return the evaluation metrics.

    Saves ``assignments``, ``buckets``, ``metrics`` and ``run_time`` (in seconds). Bucket members
    are stored only in ``assignments``, so a bucket never has to fit in a single row.
    """
    start_time = time.monotonic()
    store = Store(spark, output_dir)
    left, right = read_study_sides(spark, data_dir, right_dataset)
    with scratch_scope(spark), store.transaction():
        resolution = api.resolve_records(
            left, right, CORE_ATTRIBUTES, config, LEFT_DATASET
        )
        bucket_summary = summarize_buckets(resolution.assignments, len(CORE_ATTRIBUTES))
        resolution = replace(resolution, buckets=bucket_summary).save(store)
        elapsed_seconds = time.monotonic() - start_time
        store.replace(
            "run_time", create_params_df(spark, [[elapsed_seconds]], "seconds double")
        )
    log.info("the experiment took %.1f seconds", elapsed_seconds)
    return resolution.metrics


def sampled_experiment(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = 42,
    right_dataset: int = 2,
    config: MatchingConfig = BALANCED_PRESET,
) -> DataFrame:
    """Evaluate matching on a deterministic sample of entities, to test a config quickly."""
    left, right = (
        sample_records(side, fraction, seed)
        for side in read_study_sides(spark, data_dir, right_dataset)
    )
    metrics = evaluation.evaluate(
        assign(left, right, CORE_ATTRIBUTES, config), left, right
    )
    return sum_metrics(
        [
            left.selectExpr("1 AS n_left"),
            right.selectExpr("1 AS n_right"),
            metrics.drop("n_buckets"),
        ]
    )


def multi_dataset_experiment(
    spark: SparkSession, data_dir: str, config: MatchingConfig = BALANCED_PRESET
) -> DataFrame:
    """Match the first dataset against all others and report match counts and quality per origin."""
    left, right = read_study_sides(spark, data_dir)
    assignments = assign(left, right, CORE_ATTRIBUTES, config)
    return evaluation.evaluate_by_origin(assignments, left, right, len(CORE_ATTRIBUTES))


def compare_presets(
    spark: SparkSession, data_dir: str, right_dataset: int = 2
) -> DataFrame:
    """Compare match quality across the conservative, balanced and liberal presets."""
    return evaluation.compare_presets(
        *read_study_sides(spark, data_dir, right_dataset), CORE_ATTRIBUTES, PRESETS
    )


def ground_truth_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground-truth pairs with the number of matching columns for each."""
    true_pairs = score_pairs(
        evaluation.ground_truth(*read_study_sides(spark, data_dir)), CORE_ATTRIBUTES
    )
    return true_pairs.select(
        "left_id", "right_id", "right_origin", "entity_ref", "matching_columns"
    )


def match_errors(
    spark: SparkSession, data_dir: str, config: MatchingConfig = BALANCED_PRESET
) -> DataFrame:
    """Return every false positive and false negative pair, with the cause of the error."""
    sides = read_study_sides(spark, data_dir)
    errors = evaluation.explain_errors(
        assign(*sides, CORE_ATTRIBUTES, config),
        *encode_sides(*sides, CORE_ATTRIBUTES, config),
        CORE_ATTRIBUTES,
        config.min_score(len(CORE_ATTRIBUTES)),
    )
    return errors.drop("right_origin")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold, with and without phonetic encoding."""
    sides = read_study_sides(spark, data_dir)

    def run_sweep(phonetic: bool) -> DataFrame:
        encoded_sides = encode_sides(
            *sides, CORE_ATTRIBUTES, MatchingConfig(phonetic=phonetic)
        )
        metrics = tuning.sweep_thresholds(*encoded_sides, CORE_ATTRIBUTES)
        return metrics.selectExpr(f"{phonetic} AS phonetic", "*")

    return run_sweep(False).union(run_sweep(True))


def blocking_pass_quality(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Report the comparison cost and the number of true pairs found for each blocking pass."""
    return tuning.evaluate_passes(
        *read_study_sides(spark, data_dir), CORE_ATTRIBUTES, width
    )


def select_blocking_passes(
    spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Rank blocking passes by marginal recall gain, to choose a smaller index with known recall."""
    return tuning.rank_passes(
        *read_study_sides(spark, data_dir), CORE_ATTRIBUTES, width
    )

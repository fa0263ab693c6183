"""Build training data from clerical review verdicts and select the next pairs to review."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnull, when

from samefolk.learning.classifier import ALL_FOLDS, PairClassifier, fold_of
from samefolk.learning.features import comparable, with_features
from samefolk.operators import kernels
from samefolk.operators.pairs import fetch_pairs
from samefolk.runtime.frames import create_params_df
from samefolk.runtime.scratch import materialize
from samefolk.runtime.skew import top_n_per_group

# Number of batches of top pairs collected to the driver at a time. Does not affect the selection.
SHORTLIST_FACTOR = 10


def review_features(
    reviews: DataFrame, records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the features, ``label`` and ``fold`` of each review whose records both exist.

    All verdicts on a pair are assigned to the same fold, regardless of id order.
    """
    reviewed_ids = reviews.selectExpr("explode(array(left_id, right_id)) AS id")
    normalized = materialize(
        comparable(
            records.select("id", *columns).join(reviewed_ids, "id", "left_semi"),
            columns,
        )
    )
    review_pairs = reviews.selectExpr(
        "review_id",
        "least(left_id, right_id) AS left_id",
        "greatest(left_id, right_id) AS right_id",
        "is_match AS label",
    )
    fold = when(isnull("label"), ALL_FOLDS).otherwise(fold_of("left_id", "right_id"))
    pairs = fetch_pairs(review_pairs.withColumn("fold", fold), normalized, normalized)
    return materialize(with_features(pairs, columns, [*review_pairs.columns, "fold"]))


def select_informative_pairs(
    pairs: DataFrame, model: PairClassifier, n_batches: int, batch_size: int
) -> DataFrame:
    """Select batches of unlabelled pairs whose review would most reduce model uncertainty.

    Uses greedy D-optimal design, which favours uncertain pairs that are unlike the training data.
    The information gain does not depend on the label, so the covariance is updated right after
    each selection, which penalizes similar pairs in later selections.
    """
    # x is the feature vector, scaled so that its outer product is the pair's Fisher information.
    scaled_features = ", ".join(
        f"{feature} * spread" for feature in ["1", *model.features]
    )
    weighted = (
        pairs.withColumn("probability", model.probability())
        .withColumn("spread", expr("sqrt(probability * (1 - probability))"))
        .selectExpr(
            "review_id",
            "left_id",
            "right_id",
            "label",
            "probability",
            f"array({scaled_features}) AS x",
        )
    )
    # Deduplicate pairs, preferring labelled rows so that a reviewed pair is never selected again.
    weighted = materialize(
        top_n_per_group(
            weighted,
            ["left_id", "right_id"],
            [isnull("label"), "review_id"],
            1,
            "place",
        )
    )
    covariance = model.covariance(pairs)

    selected, shortlist, cutoff = [], [], None
    while len(selected) < n_batches * batch_size:
        vectors = np.array([row["x"] for row in shortlist]).reshape(-1, len(covariance))
        gains = np.einsum("ij,jk,ik->i", vectors, covariance, vectors).round(9)
        # Gains never increase, so a pair outside the shortlist cannot beat one above the cutoff.
        if not shortlist or gains.max() <= cutoff:
            gain = kernels.apply_arrow_kernel(
                kernels.quadratic_forms, "x", "double", matrix=covariance
            )
            candidates = weighted.filter(isnull("label")).withColumn("gain", gain)
            candidates = candidates.filter(
                ~col("review_id").isin([row[0] for row in selected])
            )
            shortlist_size = SHORTLIST_FACTOR * batch_size
            if not (
                shortlist := sorted(
                    candidates.orderBy(desc("gain"), "review_id").take(shortlist_size)
                )
            ):
                break
            gains = np.array([row["gain"] for row in shortlist])
            cutoff = gains.min() if len(shortlist) == shortlist_size else -1
        best = shortlist.pop(gains.argmax())
        update_vector = covariance @ best["x"]
        covariance = covariance - np.outer(update_vector, update_vector) / (
            1 + gains.max()
        )
        information_bits = round(float(np.log2(1 + gains.max()) / 2), 6)
        position = len(selected) // batch_size + 1, len(selected) + 1
        selected.append(
            (best["review_id"], *position, best["probability"], information_bits)
        )
    schema = "review_id long, batch_no int, pick_no int, probability double, information_bits double"
    return create_params_df(pairs.sparkSession, selected, schema)

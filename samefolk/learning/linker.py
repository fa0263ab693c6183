"""Link entire datasets with a classifier trained on their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, when

from samefolk.learning.classifier import ALL_FOLDS, PairClassifier, fold_of
from samefolk.learning.features import comparable, with_features
from samefolk.operators.blocking import pass_masks_for_widths
from samefolk.operators.evaluation import LABEL
from samefolk.operators.pairs import fetch_pairs, join_on_passes
from samefolk.operators.partners import union_sides
from samefolk.runtime.scratch import materialize, repartition_if_few_files
from samefolk.runtime.skew import top_n_per_group
from samefolk.sources.tables import CORE_ATTRIBUTES

FOLD_COLUMNS = ("left_fold", "right_fold")

# Error-tolerant blocking keys for candidate generation.
_COARSE_KEY_EXPRS = {
    "given_name": "soundex(given_name)",
    "family_name": "soundex(family_name)",
    "birth_date": "birth_date",
    "street": "concat(regexp_extract(street, '[0-9]*', 0), soundex(ltrim('0123456789 ', street)))",
    "town": "soundex(town)",
}


def _candidate_passes() -> list[int]:
    """Return blocking pass masks: any three coarse keys, or birth date or street plus any other."""
    bits = {name: 1 << i for i, name in enumerate(_COARSE_KEY_EXPRS)}
    two_key_masks = [
        mask
        for mask in pass_masks_for_widths(len(bits), 2)
        if mask & (bits["birth_date"] | bits["street"])
    ]
    three_key_masks = pass_masks_for_widths(len(bits), 3)
    return two_key_masks + [
        mask
        for mask in three_key_masks
        if not any(mask & submask == submask for submask in two_key_masks)
    ]


def candidate_features(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the features, ``label`` and folds of each right record's candidate pairs.

    A left record is a candidate if it agrees with the right record in any blocking pass. Left
    records with identical normalized values always score the same, so they are deduplicated to the
    smallest id. Folds are derived from the label, so all records of an entity share a fold.
    """
    fold = when(isnull(LABEL), ALL_FOLDS).otherwise(fold_of(LABEL))
    records = union_sides(left, right, ["origin", "id", LABEL, *CORE_ATTRIBUTES])
    records = materialize(comparable(records, CORE_ATTRIBUTES).withColumn("fold", fold))
    left = materialize(
        top_n_per_group(records.filter("is_left"), CORE_ATTRIBUTES, ["id"], 1, "place")
    )
    right = records.filter("NOT is_left")

    key_exprs = [f"{expr} AS {name}" for name, expr in _COARSE_KEY_EXPRS.items()]
    key_dfs = (side.selectExpr("id", *key_exprs) for side in (left, right))
    pair_ids = join_on_passes(
        *key_dfs, list(_COARSE_KEY_EXPRS), _candidate_passes()
    ).select("left_id", "right_id")
    pairs = fetch_pairs(
        repartition_if_few_files(materialize(pair_ids), "right_id"), left, right
    )
    passthrough_exprs = [
        "left_id",
        "right_origin",
        "right_id",
        *FOLD_COLUMNS,
        f"left_{LABEL} = right_{LABEL} AS label",
    ]
    return materialize(with_features(pairs, CORE_ATTRIBUTES, passthrough_exprs))


def predict_best_links(
    candidates: DataFrame, model: PairClassifier, min_probability: float
) -> DataFrame:
    """Return each right record's top candidate, if it reaches ``min_probability``.

    Scores are out-of-fold: they come from the model that was not trained on the record's entity.
    """
    scored = candidates.select(
        "left_id",
        "right_origin",
        "right_id",
        model.probability("right_fold").alias("probability"),
    )
    best = top_n_per_group(
        scored, ["right_id"], [desc("probability"), "left_id"], 1, "place"
    )
    return best.filter(col("probability") >= min_probability).drop("place")

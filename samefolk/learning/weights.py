"""Match weights for the Fellegi-Sunter (1969) model.

``m`` is the probability that a column agrees for a match, and ``u`` for a non-match. Columns are
assumed to be conditionally independent, so fitting needs only the pair count per agreement
pattern. Spark computes these counts over all pairs; the fit then uses one count per pattern.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from samefolk.operators.blocking import pass_masks_for_widths
from samefolk.operators.evaluation import count_true_pairs_by_pattern
from samefolk.operators.pairs import join_on_passes
from samefolk.operators.patterns import count_pairs_per_pass
from samefolk.runtime.frames import sum_metrics, cross_join_params, create_params_df

_PROBABILITY_EPSILON = 1e-12


def estimate_supervised_weights(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Estimate Laplace-smoothed ``m`` and ``u`` and log2 weights per column from the labels."""
    bit_params = [
        (name, 1 << i) for i, name in enumerate(columns)
    ], "attribute_name string, bit int"
    pass_counts = count_pairs_per_pass(
        left, right, columns, pass_masks_for_widths(len(columns), 0, 1)
    )
    counts = [
        create_params_df(left.sparkSession, *bit_params),
        cross_join_params(pass_counts, *bit_params).selectExpr(
            "attribute_name",
            "if(pass_mask = bit, n_pairs, 0) AS all_agree",
            "if(pass_mask = 0, n_pairs, 0) AS all_pairs",
        ),
        cross_join_params(
            count_true_pairs_by_pattern(left, right, columns), *bit_params
        ).selectExpr(
            "attribute_name",
            "if(agreement & bit > 0, n_pairs, 0) AS true_agree",
            "n_pairs AS true_pairs",
        ),
    ]
    return sum_metrics(counts, ["attribute_name"]).selectExpr(
        "attribute_name",
        "double(true_agree + 1) / double(true_pairs + 2) AS m",
        "double(all_agree - true_agree + 1) / double(all_pairs - true_pairs + 2) AS u",
        "log2(m / u) AS agree_weight",
        "log2((1 - m) / (1 - u)) AS disagree_weight",
    )


def _agreement_matrix(masks: Sequence[int], n_columns: int) -> np.ndarray:
    return (np.array(masks, dtype=int)[:, None] >> np.arange(n_columns) & 1).astype(
        bool
    )


@dataclass(frozen=True)
class MatchMixtureModel:
    """A mixture model of matches and non-matches, with ``match_share`` as the match prior."""

    match_share: float
    m: np.ndarray
    u: np.ndarray

    def _posteriors(self, agreements: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        match = self.match_share * np.where(agreements, self.m, 1 - self.m).prod(axis=1)
        non_match = (1 - self.match_share) * np.where(
            agreements, self.u, 1 - self.u
        ).prod(axis=1)
        return match / (match + non_match), non_match / (match + non_match)

    def match_probabilities(self, masks: Sequence[int]) -> dict[int, float]:
        """Return the posterior match probability for each agreement mask."""
        return dict(
            zip(
                masks,
                self._posteriors(_agreement_matrix(masks, len(self.m)))[0].tolist(),
            )
        )

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[int, int], n_columns: int, iterations: int = 50
    ) -> MatchMixtureModel:
        """Fit the model by expectation-maximisation on the pair counts per agreement mask."""
        agreements = _agreement_matrix(sorted(pattern_counts), n_columns)
        counts = np.array(
            [pattern_counts[mask] for mask in sorted(pattern_counts)], dtype=float
        )
        model = cls(0.001, np.full(n_columns, 0.9), np.full(n_columns, 0.01))
        for _ in range(iterations if pattern_counts else 0):
            matches, non_matches = (
                counts * posterior for posterior in model._posteriors(agreements)
            )
            estimates = (
                matches.sum() / counts.sum(),
                matches @ agreements / matches.sum(),
                non_matches @ agreements / non_matches.sum(),
            )
            model = cls(
                *[
                    np.clip(value, _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
                    for value in estimates
                ]
            )
        return model


def find_probable_pairs(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    mask_probabilities: Mapping[int, float],
) -> DataFrame:
    """Return pairs whose agreement mask is in ``mask_probabilities``, with their ``probability``.

    The minimal masks, which contain no other given mask, are used as the blocking passes.
    """
    passes = [
        mask
        for mask in mask_probabilities
        if not any(
            other != mask and mask & other == other for other in mask_probabilities
        )
    ]
    lookup_df = create_params_df(
        left.sparkSession,
        mask_probabilities.items(),
        "agreement int, probability double",
    )
    return join_on_passes(left, right, columns, sorted(passes)).join(
        broadcast(lookup_df), "agreement"
    )

"""Gradient-boosted trees trained on a bounded sample and evaluated as a SQL expression.

Features are integers from 0 to ``N_BINS - 1``. As an expression, the model can score the elements
of an array column, which a Spark ML pipeline stage cannot.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_repeat, exp, from_json, lit

from samefolk.llm.spans import let

N_BINS = 64


@dataclass(frozen=True)
class Tree:
    """A perfect binary decision tree stored in level order.

    From node n, a row goes to 2n + 2 if its feature exceeds the split threshold, else to 2n + 1.
    """

    features: list[int]
    cuts: list[int]
    leaves: list[float]

    def values(self, rows: np.ndarray) -> np.ndarray:
        features = np.array(self.features)
        thresholds = np.array(self.cuts)
        node = np.zeros(len(rows), int)
        for _ in range(len(thresholds).bit_length()):
            node = (
                2 * node
                + 1
                + (rows[np.arange(len(rows)), features[node]] > thresholds[node])
            )
        return np.array(self.leaves)[node - len(thresholds)]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose summed leaf values are the log-odds of the positive class."""

    trees: list[Tree]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-sum(tree.values(rows) for tree in self.trees)))

    def probability(self, features: Column) -> Column:
        """Return the column expression equivalent of ``probabilities`` for one feature array."""
        schema = "array<struct<features: array<int>, cuts: array<int>, leaves: array<double>>>"
        trees = from_json(
            lit(json.dumps([asdict(tree) for tree in self.trees])), schema
        )
        n_nodes = len(self.trees[0].cuts)
        levels = array_repeat(lit(0), n_nodes.bit_length())

        def predict_tree(tree: Column, row: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (row[tree["features"][node]] > tree["cuts"][node]).cast("int")
                )

            return tree["leaves"][aggregate(levels, lit(0), descend) - n_nodes]

        def predict_log_odds(row: Column) -> Column:
            return aggregate(
                trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree, row)
            )

        return 1 / (1 + exp(-let(features, predict_log_odds)))


def _fit_tree(
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree level-wise from histograms and set each leaf to a damped Newton step."""
    n_features = rows.shape[1]
    bins = np.arange(n_features) * N_BINS + rows
    node = np.zeros(len(rows), int)
    features = []
    thresholds = []
    for level in range(depth):
        shape = 2**level, n_features, N_BINS
        hist_indices = (node[:, None] * n_features * N_BINS + bins).ravel()
        cum_residual, cum_hessian = (
            np.bincount(hist_indices, np.repeat(x, n_features), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for x in (residuals, hessians)
        )
        right_gain = (cum_residual[..., -1:] - cum_residual) ** 2 / (
            cum_hessian[..., -1:] - cum_hessian + 1
        )
        gains = (cum_residual**2 / (cum_hessian + 1) + right_gain).reshape(2**level, -1)
        feature, threshold = np.divmod(gains.argmax(axis=1), N_BINS)
        node = 2 * node + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        features = features + feature.tolist()
        thresholds = thresholds + threshold.tolist()
    newton_steps = np.bincount(node, residuals, 2**depth) / (
        np.bincount(node, hessians, 2**depth) + 1
    )
    return Tree(features, thresholds, (learning_rate * newton_steps).round(4).tolist())


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees sequentially to minimise the logistic loss."""
    log_odds, trees = np.zeros(len(rows)), []
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        trees.append(
            _fit_tree(rows, labels - probs, probs * (1 - probs), depth, learning_rate)
        )
        log_odds += trees[-1].values(rows)
    return BoostedTrees(trees)

"""Gradient-boosted trees, trained on a bounded sample and evaluated as a column expression.

All trees are complete and have the same depth, so each is stored as three arrays, with the children of node n at
2n + 1 and 2n + 2. Training minimizes logistic loss using Newton steps (Friedman, 2001; Chen and Guestrin, 2016).
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmeter.llm.columns import nested_literal

_TREES_SCHEMA = (
    "array<struct<feature: array<int>, cut: array<double>, leaf: array<double>>>"
)
_SPLITS_PER_FEATURE = 32
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> list[dict]:
    """Fit `n_trees` trees to a feature matrix and binary (0 or 1) labels."""
    quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE)
    splits = [
        (feature, threshold)
        for feature, values in enumerate(rows.T)
        for threshold in np.unique(np.quantile(values, quantiles))
    ]
    features, thresholds = map(np.array, zip(*splits))
    goes_right = (rows[:, features] > thresholds).astype(np.float32)
    margins, trees = np.zeros(len(rows)), []
    for _ in range(n_trees):
        probabilities = sigmoid(margins)
        derivatives = np.stack(
            [labels - probabilities, probabilities * (1 - probabilities)]
        ).astype(np.float32)
        nodes, best_splits = np.zeros(len(rows), int), []
        for node in range(2**depth - 1):
            row_indices = np.flatnonzero(nodes == node)
            right = np.einsum(
                "sr,rc->sc", derivatives[:, row_indices], goes_right[row_indices]
            )
            left = derivatives[:, row_indices].sum(axis=1, keepdims=True) - right
            best_splits.append(
                np.argmax(
                    sum(
                        gradient**2 / (hessian + _L2_PENALTY)
                        for gradient, hessian in (left, right)
                    )
                )
            )
            nodes[row_indices] = 2 * node + 1 + goes_right[row_indices, best_splits[-1]]
        leaves = nodes - len(best_splits)
        gradient, hessian = (
            np.bincount(leaves, values, 2**depth) for values in derivatives
        )
        leaf_values = learning_rate * gradient / (hessian + _L2_PENALTY)
        margins += leaf_values[leaves]
        trees.append(
            {
                "feature": features[best_splits].tolist(),
                "cut": thresholds[best_splits].tolist(),
                "leaf": leaf_values.tolist(),
            }
        )
    return trees


def _depth(trees: list[dict]) -> int:
    return len(trees[0]["cut"]).bit_length()


def predict_margins(trees: list[dict], rows: np.ndarray) -> np.ndarray:
    """Predict log-odds for an in-memory feature matrix."""
    margins = np.zeros(len(rows))
    for tree in trees:
        features, thresholds, leaf_values = (
            np.array(tree[name]) for name in ("feature", "cut", "leaf")
        )
        nodes = np.zeros(len(rows), int)
        for _ in range(_depth(trees)):
            nodes = (
                2 * nodes
                + 1
                + (rows[np.arange(len(rows)), features[nodes]] > thresholds[nodes])
            )
        margins += leaf_values[nodes - len(thresholds)]
    return margins


def margin_column(trees: list[dict], features: Column) -> Column:
    """Return the log-odds expression for a feature array, which should be bound by `let` or be a stored column."""

    def add_tree_margin(acc: Column, tree: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            return (
                2 * node
                + 1
                + (features[tree.feature[node]] > tree.cut[node]).cast("int")
            )

        leaf_node = F.aggregate(F.lit([0] * _depth(trees)), F.lit(0), descend)
        return acc + tree.leaf[leaf_node - F.size(tree.cut)]

    return F.aggregate(
        nested_literal(trees, _TREES_SCHEMA), F.lit(0.0), add_tree_margin
    )

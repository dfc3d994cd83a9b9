"""PII span classifier: gradient-boosted trees with Platt calibration and a threshold per PII kind."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm.columns import nested_literal, let, text_or_empty
from cellmeter.llm.pii.boosting import (
    fit_trees,
    margin_column,
    predict_margins,
    sigmoid,
)
from cellmeter.llm.pii.candidates import KINDS, find_candidates, extract_features
from cellmeter.llm.pii.examples import generate_synthetic_examples

MAX_CANDIDATES = 50_000
SYNTHETIC_EXAMPLES = 6_000
# One in N texts is held out from tree training and used for calibration and threshold selection.
_HELD_OUT_EVERY = 3
_THRESHOLDS = np.linspace(0.05, 0.95, 19)


@dataclass(frozen=True)
class SpanModel:
    """Fitted span classifier. Holds only plain data, so it can be serialised with `dataclasses.asdict` and JSON."""

    trees: list[dict]
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self, candidate: Column) -> Column:
        """Return the calibrated probability that a candidate is PII of its proposed kind."""
        log_odds = (
            let(
                extract_features(candidate),
                lambda features: margin_column(self.trees, features),
            )
            * self.slope
            + self.intercept
        )
        return (1 + F.tanh(log_odds / 2)) / 2

    def threshold(self, kind: Column) -> Column:
        """Return the minimum probability required to redact a span of this kind."""
        return nested_literal(self.thresholds, "map<string, double>")[kind]


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) to smoothed labels and return the slope and intercept."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones_like(margins)])
    # Use an upper bound on the Hessian of the loss so that updates cannot overshoot.
    inv_hessian_bound = np.linalg.pinv(inputs.T @ inputs / 4)
    weights = np.array([1.0, 0.0])
    for _ in range(300):
        weights += inv_hessian_bound @ (
            inputs.T @ (targets - sigmoid(inputs @ weights))
        )
    return float(weights[0]), float(weights[1])


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest held-out cost, breaking ties by distance to the theoretical optimum."""
    redacted = probabilities >= _THRESHOLDS[:, None]
    costs = (redacted * (1 - labels) + ~redacted * labels * false_negative_cost).sum(
        axis=1
    )
    return float(
        _THRESHOLDS[
            np.lexsort([abs(_THRESHOLDS - 1 / (1 + false_negative_cost)), costs])[0]
        ]
    )


def fit_span_model(
    annotated: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    false_negative_cost: float = 2.0,
) -> SpanModel:
    """Fit a model to rows of `text` and their ground-truth `spans`, each with a `kind`, `start` and `end`.

    Uses at most `max_candidates` candidates, sampled by hash. A false negative costs `false_negative_cost`
    times as much as a false positive. Null `spans` are treated as empty. Raises `ValueError`
    unless the training split contains both positive and negative candidates.
    """
    candidates = annotated.select(
        "spans",
        F.xxhash64("text").alias("text_hash"),
        F.explode_outer(find_candidates(text_or_empty())).alias("span"),
    )
    span = F.col("span")
    is_positive = F.exists(
        "spans",
        lambda gold: (gold.kind == span.kind)
        & (gold.start == span.start)
        & (gold.end == span.end),
    )
    sample = (
        candidates.filter(~span.base)
        .select(
            extract_features(span).alias("features"),
            F.coalesce(is_positive.cast("int"), F.lit(0)).alias("label"),
            (F.col("text_hash") % _HELD_OUT_EVERY == 0).alias("held_out"),
            F.xxhash64("text_hash", "span").alias("draw"),
        )
        .orderBy("draw")
        .limit(max_candidates)
        .collect()
    )
    if len({row.label for row in sample if not row.held_out}) < 2:
        raise ValueError("the annotated texts need both right and wrong candidates")
    features, labels, held_out, _ = map(np.array, zip(*sample))
    trees = fit_trees(features[~held_out], labels[~held_out])
    features, labels = features[held_out], labels[held_out]
    margins = predict_margins(trees, features)
    slope, intercept = _fit_platt_scaling(margins, labels)
    probabilities = sigmoid(margins * slope + intercept)
    kind_masks = dict(zip(KINDS, features.T == 1))
    thresholds = {
        kind: _select_min_cost_threshold(
            probabilities[mask], labels[mask], false_negative_cost
        )
        for kind, mask in kind_masks.items()
    }
    return SpanModel(trees, slope, intercept, thresholds)


def fit_default_model(spark: SparkSession) -> SpanModel:
    """Fit a corpus-independent model to synthetic examples. Training on annotated texts gives a better model."""
    return fit_span_model(generate_synthetic_examples(spark, SYNTHETIC_EXAMPLES))

"""Predict a flow's site category from its packet and byte counters alone.

Within a category, packet counts and packet sizes are approximately log-normal. The model is therefore one
Gaussian per category over the log-transformed counters (quadratic discriminant analysis), which can be
fitted in a single aggregation instead of multiple passes.
"""

import logging

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.functions.flows import all_not_null
from cellmeter.functions.text import null_if_empty
from cellmeter.models.periods import get_holdout_start, received_since
from cellmeter.operators.versions import get_latest_versions

log = logging.getLogger(__name__)

COUNTERS = ("up_packets", "down_packets", "up_flow", "down_flow")
HOLDOUT_DAYS = 7
# Maximum number of categories sent to tasks at once. Larger models need multiple passes over the flows.
CATEGORIES_PER_PASS = 2000
# Added to every variance to keep the covariance matrix invertible for categories with few flows.
VARIANCE_FLOOR = 1e-3

MODEL = "model"
ACCURACY = "accuracy"

_FEATURES = tuple(f"log_{name}" for name in COUNTERS)


def _with_features(flows: DataFrame) -> DataFrame:
    return flows.withColumns(
        {feature: F.log(name) for feature, name in zip(_FEATURES, COUNTERS)}
    )


def fit(flows: DataFrame) -> DataFrame:
    """Fit the model, returning the flow count, mean vector and covariance matrix for each `category`."""
    covariance = F.array(
        *[F.array(*[F.covar_pop(a, b) for b in _FEATURES]) for a in _FEATURES]
    )
    return (
        _with_features(flows.where(all_not_null("category")))
        .groupBy("category")
        .agg(
            F.count("*").alias("flows"),
            F.array(*[F.avg(name) for name in _FEATURES]).alias("mean"),
            covariance.alias("covariance"),
        )
    )


def _most_likely_category(gaussians: list[Row]) -> Column:
    """Return a flow's most likely category among `gaussians`, as a struct of `misfit` and `category`.

    `misfit` is twice the negative log of the category's prior-weighted density, up to an additive constant.
    """
    categories = np.array([gaussian.category for gaussian in gaussians], dtype=object)
    means = np.array([gaussian.mean for gaussian in gaussians])
    covariances = np.array(
        [gaussian.covariance for gaussian in gaussians]
    ) + VARIANCE_FLOOR * np.eye(len(_FEATURES))
    precisions = np.linalg.inv(covariances)
    offsets = np.linalg.slogdet(covariances)[1] - 2 * np.log(
        [gaussian.flows for gaussian in gaussians]
    )

    @F.pandas_udf("misfit double, category string")
    def predict_batch(features: pd.DataFrame) -> pd.DataFrame:
        points = features.to_numpy().T
        min_loss = np.full(len(features), np.inf)
        best_index = np.zeros(len(features), dtype=int)
        for index, (mean, precision, offset) in enumerate(
            zip(means, precisions, offsets)
        ):
            centred = points - mean[:, None]
            # Avoid a matrix product: its rounding can depend on row position, scoring identical flows differently.
            loss = offset + sum(
                weight * centred[i] * centred[j]
                for (i, j), weight in np.ndenumerate(precision)
            )
            best_index[loss < min_loss] = index
            min_loss = np.minimum(min_loss, loss)
        return pd.DataFrame({"misfit": min_loss, "category": categories[best_index]})

    return predict_batch(F.struct(*_FEATURES))


def predict(flows: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_category`, which is null if the model is empty. All flow counters must be positive."""
    scored = _with_features(flows).withColumn(
        "best", F.lit(None).cast("struct<misfit: double, category: string>")
    )
    while gaussians := model.orderBy("category").head(CATEGORIES_PER_PASS):
        scored = scored.withColumn(
            "best", F.least("best", _most_likely_category(gaussians))
        )
        if len(gaussians) < CATEGORIES_PER_PASS:
            break
        scored = storage.materialize(scored)
        model = model.where(F.col("category") > gaussians[-1].category)
    return scored.withColumn("predicted_category", F.col("best.category")).drop(
        "best", *_FEATURES
    )


def get_valid_flows(records: DataFrame) -> DataFrame:
    """Return the latest version of each flow, provided all its counters are non-null and positive."""
    versions = records.select(
        "flow_id",
        "received_at",
        null_if_empty(F.col("category")).alias("category"),
        *COUNTERS,
    )
    return get_latest_versions(versions).where(
        all_not_null(*COUNTERS) & (F.least(*COUNTERS) > 0)
    )


def classify(records: DataFrame, fitted: str) -> DataFrame:
    """Predict the category of each valid flow using the model that `classify_held_out` saved under `fitted`."""
    predictions = predict(
        get_valid_flows(records), records.sparkSession.read.parquet(f"{fitted}/{MODEL}")
    )
    return predictions.select(
        "flow_id", F.col("category").alias("logged_category"), "predicted_category"
    )


def classify_held_out(records: DataFrame, out: str) -> DataFrame:
    """Train on all but the last week, then classify the holdout week using the saved model.

    Writes `MODEL` and `ACCURACY` under `out`.
    """
    is_held_out = received_since(get_holdout_start(records, HOLDOUT_DAYS))
    storage.publish_table(
        fit(get_valid_flows(records).where(~is_held_out)), f"{out}/{MODEL}"
    )
    predictions = storage.materialize(classify(records.where(is_held_out), out))
    is_correct = F.col("logged_category").eqNullSafe(F.col("predicted_category"))
    accuracy = predictions.where(all_not_null("logged_category")).agg(
        F.count("*").alias("labelled_flows"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )
    log.info(
        "held-out week: %s",
        storage.publish_table(accuracy, f"{out}/{ACCURACY}").first().asDict(),
    )
    return predictions

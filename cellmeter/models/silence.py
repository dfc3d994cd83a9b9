"""Predict which recently active phones will go silent (generate no traffic) in the next two weeks.

The model is a logistic regression on recency and frequency features over each phone's full history. It is
trained on features as of two weeks earlier, for which the labels are now known. One feature comes from
a prior model that needs no training data and is the fallback when the history is too short to train on.
"""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.functions.flows import all_not_null
from cellmeter.functions.measures import sum_or_zero
from cellmeter.models.periods import (
    get_day_after_last_arrival,
    get_holdout_start,
    received_day,
)

log = logging.getLogger(__name__)

HORIZON_DAYS = 14
FEATURES = (
    "prior_log_odds",
    "idle_days",
    "recent_records",
    "daily_records",
    "active_share",
)
# The prior assumes that a phone churns after this many days on average, and that a new phone is active weekly.
MEAN_LIFETIME_DAYS = 365
PRIOR_DAYS = 7
# Minimum training examples per class. With fewer, the model falls back to the prior.
MIN_EXAMPLES = 10

MODEL = "model.json"
QUALITY = "quality.json"


@dataclass(frozen=True)
class SilenceModel:
    """Fitted logistic regression: an intercept and a weight for each of the `FEATURES`. Serialized as JSON."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SilenceModel":
        return cls(**json.loads(storage.read_text_file(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_text_file(spark, path, json.dumps(asdict(self)))

    def risk(self) -> Column:
        """Return the probability of going silent, computed from the `build_phone_features` columns."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))


def compute_daily_activity(records: DataFrame) -> DataFrame:
    """Count records per phone and arrival `day` (days since the epoch)."""
    return (
        records.filter(all_not_null("phone"))
        .groupBy("phone", received_day().alias("day"))
        .count()
    )


def _prior_log_odds(
    active_days: Column, known_days: Column, idle_days: Column
) -> Column:
    """Return the log odds that a phone has churned or will stay idle, assuming a constant, unknown activity rate."""

    def idle_probability(days: Column | int, observed_days: Column) -> Column:
        return (
            (observed_days + PRIOR_DAYS) / (observed_days + PRIOR_DAYS + days)
        ) ** active_days

    churn_weight = idle_days / MEAN_LIFETIME_DAYS
    p_idle = idle_probability(idle_days - 1, observed_days=known_days - idle_days)
    p_still_idle = p_idle * idle_probability(HORIZON_DAYS, observed_days=known_days - 1)
    return F.log(churn_weight + p_still_idle) - F.log(p_idle - p_still_idle)


def build_phone_features(activity: DataFrame, cutoff_day: int) -> DataFrame:
    """Build features for phones active in the two weeks before `cutoff_day`, using all history before that day.

    `went_silent` is the label: true if the phone has no `activity` in the two weeks starting on `cutoff_day`.
    """
    age_days = cutoff_day - F.col("day")
    phone_stats = activity.groupBy("phone").agg(
        F.min(F.when(age_days > 0, age_days)).alias("idle"),
        F.max(age_days).alias("known_days"),
        F.count_if(age_days > 0).alias("active_days"),
        sum_or_zero(F.when(age_days.between(1, HORIZON_DAYS), F.col("count"))).alias(
            "recent"
        ),
        sum_or_zero(F.when(age_days > 0, F.col("count"))).alias("records"),
        (F.count_if(age_days.between(1 - HORIZON_DAYS, 0)) == 0).alias("went_silent"),
    )
    rates = [
        F.col(name) / (F.col("known_days") + PRIOR_DAYS)
        for name in ("records", "active_days")
    ]
    feature_exprs = [
        _prior_log_odds(*map(F.col, ("active_days", "known_days", "idle"))),
        *map(F.log, ["idle", "recent", *rates]),
    ]
    feature_cols = [expr.alias(name) for name, expr in zip(FEATURES, feature_exprs)]
    return phone_stats.filter(F.col("recent") > 0).select(
        "phone", "known_days", "went_silent", *feature_cols
    )


def _count_outcomes(phones: DataFrame) -> tuple[int, int]:
    return tuple(
        phones.agg(F.count_if("went_silent"), F.count_if(~F.col("went_silent"))).first()
    )


def fit(examples: DataFrame) -> SilenceModel:
    """Train on `build_phone_features` rows with at least a week of history, or use the prior if there are too few."""
    examples = storage.materialize(examples.filter(F.col("known_days") >= PRIOR_DAYS))
    silent_count, active_count = _count_outcomes(examples)
    if min(silent_count, active_count) < MIN_EXAMPLES:
        return SilenceModel(0.0, {"prior_log_odds": 1.0})
    labelled = examples.withColumn("label", F.col("went_silent").cast("double"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        labelled
    )
    fitted = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(vectors)
    return SilenceModel(
        fitted.intercept, dict(zip(FEATURES, fitted.coefficients.toArray().tolist()))
    )


def _evaluate_predictions(predictions: DataFrame) -> dict:
    silent_count, active_count = _count_outcomes(predictions)
    labelled = predictions.withColumn("label", F.col("went_silent").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="silence_risk")
    auc = evaluator.evaluate(labelled) if silent_count and active_count else None
    return {
        "silent_phones": silent_count,
        "active_phones": active_count,
        "area_under_roc": auc,
    }


def predict_coming_weeks(records: DataFrame, fitted: str) -> DataFrame:
    """Predict silence after the latest arrival, using the model that `predict_held_out` saved under `fitted`."""
    model = SilenceModel.load(records.sparkSession, f"{fitted}/{MODEL}")
    return build_phone_features(
        compute_daily_activity(records), get_day_after_last_arrival(records)
    ).select("phone", model.risk().alias("silence_risk"))


def predict_held_out(records: DataFrame, out: str) -> DataFrame:
    """Train on earlier data and predict silence in the last two weeks. Writes `MODEL` and `QUALITY` under `out`."""
    spark = records.sparkSession
    cutoff_day = get_holdout_start(records, HORIZON_DAYS)
    activity = storage.materialize(compute_daily_activity(records))
    with storage.publishing(spark, out) as staging_dir:
        model = fit(build_phone_features(activity, cutoff_day - HORIZON_DAYS))
        model.save(spark, f"{staging_dir}/{MODEL}")
        scored = build_phone_features(activity, cutoff_day).select(
            "phone", "went_silent", model.risk().alias("silence_risk")
        )
        predictions = storage.materialize(scored)
        metrics_json = json.dumps(_evaluate_predictions(predictions))
        storage.write_text_file(spark, f"{staging_dir}/{QUALITY}", metrics_json)
    log.info("held-out weeks: %s", metrics_json)
    return predictions

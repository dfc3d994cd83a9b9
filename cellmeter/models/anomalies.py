"""Score phones for anomalous behaviour that suggests a pooled number, tethering or abuse.

Each signal is converted to a robust z-score using its median and spread across all phones. Medians and
quantiles are used because they are not skewed by the outliers being detected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.flows import is_error, all_not_null, site
from cellmeter.functions.measures import sum_or_zero, totals
from cellmeter.functions.text import null_if_empty
from cellmeter.functions.times import DAY, HOUR, time_slot
from cellmeter.storage import materialize

SIGNALS = (
    "daily_flow",
    "daily_records",
    "daily_hours",
    "peak_hour_records",
    "site_count",
    "access_point_count",
    "upload_percent",
    "error_percent",
)
ANOMALY_THRESHOLD = 4.0
# Smoothing terms added to the percentage denominators, so that phones with only a few
# records do not get extreme values.
PRIOR_RECORDS = 20
PRIOR_BYTES = 1_000_000
# Z-score of the 90th percentile of a normal distribution.
_NORMAL_P90 = 1.2816
_MIN_SPREAD = 0.25


def compute_phone_signals(records: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` for each phone in a single scan. Daily metrics are averaged over active days."""
    dimensions = {
        "day": time_slot("started_at", DAY),
        "hour": time_slot("started_at", HOUR),
        "site": null_if_empty(site()),
        "access_point": null_if_empty(F.col("access_point")),
    }
    sent, received = (F.greatest(name, F.lit(0)) for name in ("up_flow", "down_flow"))
    dimension_totals = (
        records.filter(all_not_null("phone"))
        .withColumns(
            dimensions
            | {
                "sent": sent,
                "bytes": sent + received,
                "errors": is_error().cast("long"),
            }
        )
        .groupingSets(
            [["phone", dimension] for dimension in dimensions], "phone", *dimensions
        )
        .agg(
            F.count("*").alias("rows"),
            *totals("sent", "bytes", "errors"),
            F.grouping("day").alias("not_by_day"),
        )
    )
    phone_totals = {
        name: sum_or_zero(F.when(F.col("not_by_day") == 0, F.col(name)))
        for name in ("rows", "sent", "bytes", "errors")
    }
    active_days = F.greatest(F.count("day"), F.lit(1))
    return dimension_totals.groupBy("phone").agg(
        phone_totals["rows"].alias("record_count"),
        (phone_totals["bytes"] / active_days).alias("daily_flow"),
        (phone_totals["rows"] / active_days).alias("daily_records"),
        (F.count("hour") / active_days).alias("daily_hours"),
        F.max(F.when(all_not_null("hour"), F.col("rows")).otherwise(0)).alias(
            "peak_hour_records"
        ),
        F.count("site").alias("site_count"),
        F.count("access_point").alias("access_point_count"),
        (phone_totals["sent"] / (phone_totals["bytes"] + PRIOR_BYTES) * 100).alias(
            "upload_percent"
        ),
        (phone_totals["errors"] / (phone_totals["rows"] + PRIOR_RECORDS) * 100).alias(
            "error_percent"
        ),
    )


def score_phones(records: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return each phone's `anomaly_score`, `is_anomalous` flag, top contributor (`main_signal`) and all signals.

    The score is the L2 norm of the robust z-scores of the log-transformed signals. Negative z-scores
    are clipped to zero, since low activity is not a concern.
    """
    signals = materialize(compute_phone_signals(records))
    quantiles = signals.agg(
        *[F.percentile_approx(F.log1p(name), [0.5, 0.9]) for name in SIGNALS]
    ).first()
    z_scores = []
    for name, signal_quantiles in zip(SIGNALS, quantiles):
        median, p90 = signal_quantiles or (0.0, 0.0)
        spread = max((p90 - median) / _NORMAL_P90, _MIN_SPREAD)
        z_scores.append(F.greatest((F.log1p(name) - median) / spread, F.lit(0.0)))
    score = F.sqrt(sum(z_score**2 for z_score in z_scores))
    top_signal = F.greatest(
        *[
            F.struct(z_score.alias("excess"), F.lit(name).alias("name"))
            for name, z_score in zip(SIGNALS, z_scores)
        ]
    )
    return signals.select(
        "phone",
        score.alias("anomaly_score"),
        (score > threshold).alias("is_anomalous"),
        F.when(score > 0, top_signal["name"]).alias("main_signal"),
        "record_count",
        *SIGNALS,
    )

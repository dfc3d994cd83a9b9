"""Models trained on the archived flow records, with the last days held out to evaluate predictions."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.models import (
    anomalies,
    categories,
    load_forecast,
    missing_bytes,
    segments,
    silence,
)
from cellmeter.sources.tables import flow_records
from cellmeter.storage import scratch_path


def usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster phones into six segments by the site categories they use.

    The features are the share of a phone's records in each category. One row per phone with a
    `record_count` of at least ten categorised records, with its `segment` (0 to 5) and `centre_distance`
    from that segment's centroid. The centroids are saved so that new phones can be assigned to segments.
    """
    return segments.segment_phones(
        flow_records(spark, data_dir), scratch_path(spark, "centres")
    )


def classify_flow_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of last week's flows from their packet and byte counters.

    Intended for traffic with an unknown host. The model is trained on the earlier weeks and saved with
    its accuracy. One row per flow in the last seven days of arrivals whose latest version has four
    positive counters, with its `logged_category`, if any, and its `predicted_category`.
    """
    return categories.classify_held_out(
        flow_records(spark, data_dir), scratch_path(spark, "classifier")
    )


def estimate_missing_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing download byte counts from packet counts.

    Without this, totals are understated. One row per flow whose latest version has no `down_flow`.
    `bytes_per_packet` is the rate fitted for its category, and `estimated_down_flow` is that rate times
    its download packet count.
    """
    return missing_bytes.estimate_missing_bytes(flow_records(spark, data_dir))


def forecast_gateway_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each gateway's hourly record count for the last week from the preceding weeks.

    One row per `ip` seen before that week and `hour_start` within it, with `forecast_records` and
    `actual_records`. The squared error is saved along with those of two naive baselines: predicting zero
    and repeating the previous week.
    """
    return load_forecast.forecast_held_out(
        flow_records(spark, data_dir), scratch_path(spark, "errors")
    )


def predict_silent_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which recently active phones generate no traffic in the last two weeks.

    These subscribers are at risk of churn. One row per phone seen in the preceding two weeks.
    `silence_risk` is the probability predicted from earlier records only, and `went_silent` is the actual
    outcome. The model is saved with its evaluation metrics.
    """
    return silence.predict_held_out(
        flow_records(spark, data_dir), scratch_path(spark, "silence")
    )


def anomalous_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score phones for anomalies in volume, timing, sites and access points.

    High scores suggest shared numbers, tethering or abuse. One row per phone. `anomaly_score` measures how
    far its features exceed their medians, scaled by typical deviation, and `is_anomalous` flags a
    score over 4. `main_signal` names the most anomalous feature and is followed by the feature columns.
    """
    return anomalies.score_phones(flow_records(spark, data_dir))

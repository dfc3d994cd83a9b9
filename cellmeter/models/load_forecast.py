"""Forecast each gateway's hourly record count one week ahead.

A single gateway's hourly counts are noisy and include outages, while daily and weekly seasonality
is similar across gateways. The forecast is therefore the gateway's own level multiplied by a weekly
profile estimated from all gateways.

Both estimates use the full history. Days are downweighted the further they are from the gateway's latest
data and the more their count deviates from its median, which dampens spikes and outages without clipping.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.functions.flows import all_not_null
from cellmeter.functions.times import HOUR, time_slot
from cellmeter.models.periods import get_day_after_last_arrival, get_holdout_start

log = logging.getLogger(__name__)

WEEK_HOURS = 168
# Days from a gateway's latest data at which the recency weight drops to half. It never reaches zero.
HALF_WEIGHT_DAYS = 28
# Number of records an hour of the week needs before its observed rate outweighs the smoothed profile.
PROFILE_PRIOR = 2000
# Pseudocount added to daily counts before comparing them, since small counts are noisy.
CHANCE_RECORDS = 10


def _day() -> Column:
    return F.floor(F.col("hour") / 24).alias("day")


def _compute_daily_weights(history: DataFrame) -> DataFrame:
    """Return `records` and `weight` per gateway for every day the feed has data, from the gateway's first day on."""
    daily_counts = history.groupBy("ip", _day()).agg(F.sum("records").alias("records"))
    feed_days = np.array(
        [day for (day,) in history.select(_day()).distinct().collect()], np.int64
    )
    gateway_stats = daily_counts.groupBy("ip").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.median("records").alias("usual"),
    )
    records = F.zeroifnull("records")
    recency_weight = 1 / (
        1 + ((F.col("day") - F.col("last_day")) / HALF_WEIGHT_DAYS) ** 2
    )
    robustness_weight = F.exp(
        -(F.log((records + CHANCE_RECORDS) / (F.col("usual") + CHANCE_RECORDS)) ** 2)
    )
    gateway_days = gateway_stats.withColumn("day", F.explode(F.lit(feed_days))).filter(
        "day >= first_day"
    )
    gateway_days = gateway_days.join(daily_counts, ["ip", "day"], "left")
    return gateway_days.select(
        "ip",
        "day",
        records.alias("records"),
        (recency_weight * robustness_weight).alias("weight"),
    )


def _sum_by_index(
    df: DataFrame, index_col: str, period: int, value: Column
) -> np.ndarray:
    sums = dict(
        df.groupBy(F.pmod(index_col, F.lit(period)))
        .agg(F.sum(value * F.col("weight")))
        .collect()
    )
    return np.array([sums.get(index, 0.0) for index in range(period)])


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("weight")) / F.sum("weight")


def _estimate_weekly_profile(
    history: DataFrame, daily_weights: DataFrame
) -> np.ndarray:
    """Estimate the relative rate for each hour of the week, as a 7 x 24 array."""
    weighted_hours = history.select("*", _day()).join(
        daily_weights.drop("records"), ["ip", "day"]
    )
    records = _sum_by_index(
        weighted_hours, "hour", WEEK_HOURS, F.col("records")
    ).reshape(7, 24)
    means = daily_weights.groupBy("ip").agg(
        _weighted_mean(F.col("records")).alias("mean")
    )
    # Expected hourly counts without seasonality. Add-one smoothing keeps unobserved hours at this baseline.
    baseline = np.outer(
        _sum_by_index(daily_weights.join(means, "ip"), "day", 7, F.col("mean")),
        np.full(24, 1 / 24),
    )
    day_factors, hour_factors = (
        (records.sum(axis) + 1) / (baseline.sum(axis) + 1) for axis in (1, 0)
    )
    return (records + PROFILE_PRIOR * np.outer(day_factors, hour_factors)) / (
        baseline + PROFILE_PRIOR
    )


def forecast_week(hourly_counts: DataFrame) -> DataFrame:
    """Forecast hours 0 to 167 for each `ip` from its historical `records` (rows with a negative `hour`)."""
    history = hourly_counts.filter(F.col("hour") < 0)
    daily_weights = storage.materialize(_compute_daily_weights(history))
    profile = _estimate_weekly_profile(history, daily_weights)
    exposure = F.get(F.lit(profile.sum(axis=1)), F.pmod("day", F.lit(7)).cast("int"))
    levels = daily_weights.groupBy("ip").agg(
        (_weighted_mean(F.col("records")) / _weighted_mean(exposure)).alias("level")
    )
    hourly_rates = levels.select(
        "*", F.posexplode(F.lit(profile.ravel())).alias("hour", "rate")
    )
    return hourly_rates.select(
        "ip", "hour", (F.col("level") * F.col("rate")).alias("forecast_records")
    )


def _count_hourly_records(records: DataFrame, first_day: int) -> DataFrame:
    """Count `records` per gateway and arrival `hour`, with hours relative to the start of `first_day`."""
    hour = (time_slot("received_at", HOUR) - first_day * 24).alias("hour")
    return storage.materialize(
        records.filter(all_not_null("ip"))
        .groupBy("ip", hour)
        .agg(F.count("*").alias("records"))
    )


def _hour_start(first_day: int) -> Column:
    return F.timestamp_seconds(
        (F.col("hour").cast("long") + first_day * 24) * HOUR
    ).alias("hour_start")


def forecast_coming_week(records: DataFrame) -> DataFrame:
    """Forecast the seven days after the latest arrival date."""
    first_day = get_day_after_last_arrival(records)
    return forecast_week(_count_hourly_records(records, first_day)).select(
        "ip", _hour_start(first_day), "forecast_records"
    )


def forecast_held_out(records: DataFrame, errors_path: str) -> DataFrame:
    """Backtest on the last week of arrivals using the preceding weeks, and return forecasts alongside actuals.

    Writes the sum of squared errors to `errors_path` for the forecast and two baselines: predicting 0
    and repeating the previous week.
    """
    first_day = get_holdout_start(records, 7)
    hourly_counts = _count_hourly_records(records, first_day)
    previous_week = hourly_counts.select(
        "ip",
        (F.col("hour") + WEEK_HOURS).alias("hour"),
        F.col("records").alias("before"),
    )
    backtest = (
        forecast_week(hourly_counts)
        .join(
            hourly_counts.withColumnRenamed("records", "actual_records"),
            ["ip", "hour"],
            "left",
        )
        .join(previous_week, ["ip", "hour"], "left")
        .fillna({"actual_records": 0, "before": 0})
    )
    forecasts = {
        "forecast_error": F.col("forecast_records"),
        "zero_error": 0,
        "last_week_error": F.col("before"),
    }
    errors = [
        F.sum((F.col("actual_records") - forecast) ** 2).alias(name)
        for name, forecast in forecasts.items()
    ]
    log.info(
        "held-out week: %s",
        storage.publish_table(backtest.agg(*errors), errors_path).first().asDict(),
    )
    return backtest.select(
        "ip", _hour_start(first_day), "actual_records", "forecast_records"
    )

"""Date helpers for holdout periods (the last days of the data) and forecast periods (the days after it)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.times import DAY, time_slot


def received_day() -> Column:
    """Return the UTC arrival date, as days since the epoch."""
    return time_slot("received_at", DAY)


def received_since(day: int) -> Column:
    """Match records received on or after `day`. A plain comparison allows predicate pushdown to the Parquet scan."""
    return F.col("received_at") >= F.timestamp_seconds(F.lit(day * DAY))


def get_day_after_last_arrival(records: DataFrame) -> int:
    """Return the day after the latest arrival date, as days since the epoch."""
    (last_day,) = records.agg(F.max(received_day())).first()
    return (last_day or 0) + 1


def get_holdout_start(records: DataFrame, holdout_days: int) -> int:
    """Return the first day of the holdout period ending on the latest arrival date, as days since the epoch."""
    return get_day_after_last_arrival(records) - holdout_days

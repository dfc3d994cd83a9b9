"""UTC date and timestamp arithmetic, independent of the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmeter.functions.measures import int_div

# Durations, in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

MICROS_PER_SECOND = 1_000_000


def time_slot(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the timestamp's time bucket, counting buckets of length `seconds` from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_slot(timestamp, HOUR) * HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def is_in_dates(day: Column, date_strings: Iterable[str]) -> Column:
    """Return true if `day` matches one of the given date strings."""
    return day.isin([F.lit(date_string).cast("date") for date_string in date_strings])


def shifted(timestamp: Column | str, seconds: int) -> Column:
    """Offset a timestamp by a fixed number of seconds."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def floor_millis(micros: Column) -> Column:
    """Convert a duration from microseconds to whole milliseconds, rounding towards negative infinity."""
    return int_div(micros - F.pmod(micros, F.lit(1000)), 1000)

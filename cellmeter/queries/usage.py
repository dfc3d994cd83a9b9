"""Per-phone network usage over time."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.analytics import usage
from cellmeter.sources.tables import flow_records


def rolling_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each phone's daily traffic with rolling seven-day and month-to-date sums.

    One row per phone and `log_day` on which it has records. `day_flow` is that day's traffic.
    `week_flow` covers the seven calendar days ending on that day, of which `active_days` have records, and
    `month_flow` covers the month to date.
    """
    return usage.rolling_usage(flow_records(spark, data_dir))


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a phone's usage spikes above its baseline, as an early warning of a high bill.

    A baseline requires seven active days: `median_flow` is the median daily traffic and `spread` is the
    median absolute deviation (MAD). One row per phone and `log_day` whose `day_flow` is more than six MADs
    above the median. Phones with a MAD of zero are never flagged.
    """
    return usage.usage_spikes(flow_records(spark, data_dir))


def phone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each phone's records and sum the traffic per session.

    A gap of more than 30 minutes between start times ends a session. One row per phone and `session_no`,
    numbered chronologically from 1, with `first_at`, `last_at`, `record_count` and `total_flow`.
    """
    return usage.phone_sessions(flow_records(spark, data_dir))


def phone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each phone: volume, active days, sites, top category and most frequent access point.

    One row per phone, with `record_count`, `total_flow`, `active_days` and `site_count`. `top_category`
    has the most bytes and `home_access_point` has the most records. Ties are broken by ascending
    name, and each is null if the phone's records have no value for it.
    """
    return usage.phone_profiles(flow_records(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and traffic for weekly cohorts of phones.

    A cohort contains the phones first seen in the week starting on the Monday `cohort_week`. One row per
    cohort and `weeks_since` with any activity, with `active_phones`, their `total_flow`, and
    `retention`, their share of the cohort.
    """
    return usage.weekly_retention(flow_records(spark, data_dir))

"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.analytics import estimates
from cellmeter.sources.tables import flow_records, log_lines
from cellmeter.storage import publish_table, scratch_path


def approx_active_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day active phones per gateway from stored sketches, without a rescan.

    One row per `ip` and `log_day`, with its exact `record_count`. `day_phones` and `week_phones` estimate
    the distinct phones for that day and for the 7-day window ending on it, usually to within 1%.
    """
    sketches = estimates.build_phone_sketches(flow_records(spark, data_dir))
    return estimates.estimate_active_phones(
        publish_table(sketches, scratch_path(spark, "phone_sketches"))
    )


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of flow size per category, without sorting.

    One row per `category` (empty if unknown) and `pct` (50, 90 or 99). `flow_estimate` is that
    percentile over the category's `record_count` records that have both byte counts.
    """
    return estimates.estimate_flow_quantiles(flow_records(spark, data_dir))


def approx_heavy_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter phones by traffic, using one compact stored summary per collector.

    `all_flow` is the exact total traffic, excluding negative lines. Every phone with at least 0.5% of it is
    returned, and none with under 0.4%. `flow_estimate` underestimates by at most 0.1% of `all_flow`.
    """
    summaries = estimates.build_heavy_hitter_summaries(log_lines(spark, data_dir))
    return estimates.find_heavy_hitters(
        publish_table(summaries, scratch_path(spark, "heavy_phones"))
    )


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many phones each pair of categories shares, without joining their records.

    One row per pair with `category_a` < `category_b`. `either_phones` is the size of the union and
    `both_phones` is the size of the intersection. Both errors are usually within 1% of the true union size.
    """
    return estimates.estimate_category_overlap(flow_records(spark, data_dir))


def traffic_weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample flows with probability proportional to size, for unbiased estimates of totals.

    Each distinct record is sampled with probability `total_flow` / 1,000,000, so flows of 1 MB or more are
    always included. Sum `weighted_flow` over any subset of the sample to estimate that subset's positive
    traffic. Sampling is deterministic.
    """
    return estimates.weighted_sample(flow_records(spark, data_dir))

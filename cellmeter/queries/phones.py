"""Views of the per-phone totals: by prefix, subscriber, feed, area and rank."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.analytics import areas, phones
from cellmeter.operators.parsing import extract_records, extract_totals
from cellmeter.operators.versions import get_latest_versions
from cellmeter.queries.steps import sum_by_phone
from cellmeter.sources import landing
from cellmeter.sources.tables import (
    flow_records,
    log_files,
    log_lines,
    number_blocks,
    totals_lines,
)
from cellmeter.storage import scratch_path


def report_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare phone rankings between consecutive monthly reports.

    One row per `report_month` (except the first) and phone in either report. `total_flow`, `phone_rank`,
    `previous_flow` and `previous_rank` are null if the phone is absent from the corresponding report.
    Tied phones share a rank. `movement` is "new", "gone", "up", "down" or "same".
    """
    return phones.rank_changes(extract_totals(totals_lines(spark, data_dir)))


def prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic and phone counts by prefix, by prefix bucket and overall, to measure routing skew.

    `grain` is "prefix", "bucket" or "all", and `bucket` and `prefix` are null where they are rolled
    up. Each row has its `phone_count` and traffic. Phones without a valid prefix are in bucket -1,
    so every grain sums to the total for the whole log.
    """
    return phones.prefix_rollup(sum_by_phone(spark, data_dir))


def top_phones_per_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten phones by traffic in each prefix bucket, including ties.

    One row per phone whose `bucket_rank` is at most 10, with its traffic. Tied phones share a rank,
    so a bucket can have more than ten rows. Phones without a bucket are not ranked.
    """
    return phones.top_phones_per_bucket(sum_by_phone(spark, data_dir))


def normalized_phone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum traffic per subscriber after normalizing phone number formats.

    One row per `clean_phone`: the number in ASCII digits, without spaces, hyphens, quotes or country
    code. Values that are not numbers are left unchanged. `spellings` counts the merged variants.
    """
    return phones.subscriber_totals(sum_by_phone(spark, data_dir))


def combined_feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each phone's traffic across all three feeds, which cover disjoint sets of flows.

    One row per phone. `probe_flow` comes from the latest version of each flow record, `log_flow` from
    the delivered log lines and `landing_flow` from the readable files in the landing area.
    `total_flow` is their sum.
    """
    records = flow_records(spark, data_dir).select(
        "flow_id", "received_at", "phone", "up_flow", "down_flow"
    )
    files = log_files(spark, data_dir).select("file_name", "file_bytes")
    return phones.feed_totals(
        probe_flow=get_latest_versions(records),
        log_flow=extract_records(log_lines(spark, data_dir)),
        landing_flow=extract_records(landing.lines(landing.unpack_blocks(files))),
    )


def usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of per-phone traffic in each prefix bucket, for sizing data plans.

    One row per `bucket` (-1 for phones without one), with its `phone_count`. `p50_flow`,
    `p90_flow` and `p99_flow` are nearest-rank percentiles of the per-phone totals,
    and `max_flow` is the maximum.
    """
    return phones.usage_percentiles(sum_by_phone(spark, data_dir))


def usage_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of traffic over phones sorted by descending traffic.

    One row per phone, at position `phone_pos` in the report. The phones up to and including it make up
    `top_percent` of all phones, rounded up, and generate `running_flow`. `running_share` is that as a
    fraction of total traffic, or null if total traffic is 0.
    """
    return phones.usage_concentration(sum_by_phone(spark, data_dir))


def totals_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map traffic to areas by prefix lookup, write it per area, and aggregate it by carrier and area.

    Each record uses the longest matching phone prefix in effect on its start date, falling back to
    its arrival date. Per-phone totals are written partitioned by area. The result has one row
    per `carrier` and `area`, "(none)" where unknown, with `record_count`, `phone_count` and traffic.
    """
    phone_totals = areas.phone_totals_by_area(
        flow_records(spark, data_dir), number_blocks(spark, data_dir)
    )
    return areas.area_totals(
        areas.write_partitioned_by_area(phone_totals, scratch_path(spark, "areas"))
    )

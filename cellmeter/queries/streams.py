"""Queries that run the streaming jobs by replaying the archive in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.sources import tables
from cellmeter.sources.replay import replay
from cellmeter.storage import scratch_path
from cellmeter.streaming.flows import FirstArrivals, RetryMatches
from cellmeter.streaming.job import StreamJob
from cellmeter.streaming.logs import PhoneTotals, PrefixRouter
from cellmeter.streaming.network import AccessPointVisits, GatewayLoad, GatewayOutages
from cellmeter.streaming.usage import CapAlerts, DailyLeaders, HourlyTotals


def _run_flow_stream(
    job_type: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_type(spark, scratch_path(spark, "stream"))
    replay(tables.flow_records(spark, data_dir).select(*job.READS), job.start)
    job.close()
    return job.result()


def stream_phone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-phone totals as log files arrive.

    One row per phone, with its `line_count` and traffic, matching the batch report. Rejected
    lines are quarantined.
    """
    job = PhoneTotals(spark, scratch_path(spark, "stream"))
    replay(tables.log_lines(spark, data_dir), job.start, as_text=True)
    return job.result()


def stream_route_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming record to the output for its prefix bucket, exactly once.

    One row per valid line, keyed by `entry_id`, with the `bucket` it was written to. Lines with an
    invalid number or prefix are quarantined alongside the bucket outputs.
    """
    router = PrefixRouter(spark, scratch_path(spark, "stream"))
    replay(
        tables.log_lines(spark, data_dir).select("entry_id", "received_at", "line"),
        router.start,
    )
    return router.result()


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish final hourly totals per phone two hours after each hour ends.

    Published hours are immutable, so they are safe to bill. One row per `hour_start` and phone, with the
    `record_count` and traffic of on-time records. Other records are quarantined with a reason.
    """
    return _run_flow_stream(HourlyTotals, spark, data_dir)


def stream_gateway_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each gateway's traffic and errors over a one-hour sliding window.

    One row per `ip` and `window_start`, which falls on every quarter hour, with `record_count`,
    `error_count` (status 400 or above) and traffic. Late records update their windows.
    """
    return _run_flow_stream(GatewayLoad, spark, data_dir)


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records resent by probes, emitting each flow exactly once.

    One row per `flow_id`, with the first version received. Later records for the flow are dropped,
    including corrections, regardless of how late they arrive.
    """
    flows = _run_flow_stream(FirstArrivals, spark, data_dir)
    return flows.select(
        "flow_id", "phone", "started_at", "up_flow", "down_flow", "received_at"
    )


def stream_daily_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live leaderboard of each day's top ten phones by traffic.

    One row per `log_day` and `day_rank` from 1 to 10, with the `phone` and its `total_flow`. Ties are broken
    by phone. Late records and corrections update the leaderboard for their start date.
    """
    return _run_flow_stream(DailyLeaders, spark, data_dir)


def stream_cap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per threshold when a phone's monthly traffic reaches 80% and 100% of the data cap.

    The cap is 10,000,000 bytes per month, based on arrival time. One row per phone, `usage_month` and
    `cap_percent` reached, with the time in `reached_at` and the usage at that time in `used_flow`. Records
    with the same arrival time are counted together.
    """
    return _run_flow_stream(CapAlerts, spark, data_dir)


def stream_access_point_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each phone's records into access point visits, with their times and traffic.

    A visit continues while a phone's records at one access point start at most ten minutes apart, so a late
    record can merge two visits. One row per visit, with `first_at`, `last_at`, `record_count` and
    `total_flow`.
    """
    return _run_flow_stream(AccessPointVisits, spark, data_dir)


def stream_retry_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed request to the successful retry that followed, if any.

    One row per flow that first arrived with status 400 or above. `retry_flow_id` is the next successful flow
    for the same `phone` and `site` within 60 seconds, and `wait_ms` is the delay. Both are null if there is
    no match, which indicates a user-visible failure.
    """
    return _run_flow_stream(RetryMatches, spark, data_dir)


def stream_gateway_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages during which a gateway logged no records.

    These cause gaps in the reports. One row per `ip` and gap of more than six hours between start times,
    from `silent_from` to `silent_until`, which is null for an ongoing outage. Start times more than 30 days
    from the arrival time are ignored.
    """
    return _run_flow_stream(GatewayOutages, spark, data_dir)

"""Persistent tables, loaded incrementally from the archive in batches."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.plans.incremental import (
    CurrentFlows,
    DailyReports,
    DeliveryTotals,
    LifetimeTotals,
)
from cellmeter.plans.ingest import TypedLog
from cellmeter.sources import tables
from cellmeter.sources.replay import split_daily_batches
from cellmeter.storage import scratch_path


def ingest_typed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log into a typed table with all eleven fields, partitioned by day.

    Downstream queries can then skip parsing. One row per valid line, keyed by `entry_id`. Malformed fields
    are null, as are the six middle fields of a line with an unexpected field count. `log_day` is the date
    of `started_at`. Rejected lines are quarantined, and loading is idempotent.
    """
    typed_log = TypedLog(spark, scratch_path(spark, "typed_log"))
    typed_log.load(tables.log_lines(spark, data_dir))
    return typed_log.records()


def upsert_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize lifetime totals per phone from historical reports, then upsert the logs by day.

    One row per phone from either source. `opening_flow` is the traffic carried over from the historical
    reports, and `last_received_at` is the arrival time of its latest log line, or null if it has none.
    """
    lifetime_totals = LifetimeTotals(spark, scratch_path(spark, "lifetime_totals"))
    lifetime_totals.open(tables.totals_lines(spark, data_dir))
    for batch in split_daily_batches(tables.log_lines(spark, data_dir)):
        lifetime_totals.merge_days(batch)
    return lifetime_totals.totals()


def replace_redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update per-phone totals when a redelivered file replaces its previous version.

    Only the latest delivery of each `file_path` is counted, regardless of processing order. One row
    per phone in those deliveries, with its `line_count` and traffic.
    """
    delivery_totals = DeliveryTotals(spark, scratch_path(spark, "delivery_totals"))
    for batch in split_daily_batches(tables.log_lines(spark, data_dir)):
        delivery_totals.apply(batch)
    return delivery_totals.totals()


def upsert_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each flow, handling duplicate, redelivered and corrected records.

    One row per `flow_id`, with the values of the most recently received record, including nulls.
    `first_received_at` is the flow's earliest arrival time.
    """
    current_flows = CurrentFlows(spark, scratch_path(spark, "current_flows"))
    for batch in split_daily_batches(tables.flow_records(spark, data_dir)):
        current_flows.apply(batch)
    return current_flows.flows().select(
        "flow_id",
        "phone",
        "started_at",
        "up_flow",
        "down_flow",
        "received_at",
        "first_received_at",
    )


def daily_reports_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one sorted report per day, backfilling only the days affected by late records.

    One row per `log_day` and phone, read back from the daily report. `line_pos` is its position by
    descending traffic. Records are assigned to their start date, however late they arrive. Records with
    no phone or start time are quarantined.
    """
    daily_reports = DailyReports(spark, scratch_path(spark, "daily_reports"))
    for batch_index, batch in enumerate(
        split_daily_batches(tables.flow_records(spark, data_dir))
    ):
        daily_reports.apply(f"batch-{batch_index}", batch)
    return daily_reports.lines()

"""Data quality audits for missing, misparsed, duplicate and late data in the feeds."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.analytics import audits
from cellmeter.sources.tables import flow_records, log_lines, totals_lines


def log_quality_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each delivered log file by parse outcome, to detect faulty collectors.

    One row per `collector`, `file_path` and `received_at`. `line_count` breaks down into
    `skipped_lines` (null or too short), `rejected_lines` (invalid number) and `accepted_lines`. Among
    accepted lines, `odd_width_lines` counts those without the usual eleven fields. `total_flow` is the
    traffic of all accepted lines.
    """
    return audits.delivery_quality(log_lines(spark, data_dir))


def shifted_measure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per phone, the traffic that is misparsed on lines with an empty status.

    These lines lose their last field, so the reports read the byte counts one field too far left. One
    row per affected phone: for its `shifted_lines`, `counted_flow` is the reported traffic, `true_flow`
    is the logged traffic, and `missed_flow` is the undercount, which can be negative.
    """
    return audits.misaligned_field_traffic(log_lines(spark, data_dir))


def recoverable_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much quarantined traffic lenient number parsing could recover.

    One row per phone with `rejected_lines`. `recoverable_lines` counts those where both byte counts parse
    once padding, full-width digits and all-zero decimals are allowed. `recoverable_flow` is the
    traffic on those lines, which is missing from the phone's total.
    """
    return audits.recoverable_traffic(log_lines(spark, data_dir))


def deduplicated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-phone totals over deduplicated lines, along with the traffic added by duplicates.

    Lines are duplicates if their text matches, within or across files, ignoring a leading byte-order
    mark and trailing tabs. One row per phone: `flow_count` distinct lines sum to `up_flow`, `down_flow`
    and `total_flow`, while `repeat_lines` duplicates inflate the standard report by `repeat_flow`.
    """
    return audits.deduplicated_totals(log_lines(spark, data_dir))


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each redelivered log file against its previous delivery, to show whether a report must be rebuilt.

    One row per redelivery (`file_path`, `received_at`); `previous_at` identifies the previous delivery.
    `added_lines` and `removed_lines` compare the two ignoring line order, `flow_change` is the net
    change in the file's traffic, and `change` is "same", "extended", "shortened" or "rewritten".
    """
    return audits.redelivery_changes(log_lines(spark, data_dir))


def totals_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored reports for malformed lines, stale totals, duplicate phones and sort order violations.

    One row per `report_month`, with its `line_count` and `rejected_lines`. Among the valid lines,
    `stale_lines` store a total other than up plus down, `repeated_phones` occur more than once,
    `order_breaks` sort before the preceding line in their file, and `total_flow` is the traffic.
    """
    return audits.audit_totals(totals_lines(spark, data_dir))


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order records per gateway, to determine when a report can be finalized.

    One row per `ip` and `received_day`. Of its `record_count`, `untimed_records` have no start time,
    `ahead_records` start after they arrive and `late_records` lag by over an hour; `max_lag_ms` is the
    maximum lag. `overtaken_records` arrived after a record that started over ten minutes later.
    """
    return audits.delivery_lags(flow_records(spark, data_dir))

"""Individual steps of the report jobs, for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.operators import parsing, totals
from cellmeter.operators.totals import TOTALS_COLUMNS
from cellmeter.queries import restored
from cellmeter.sinks import reports
from cellmeter.sources import tables, text
from cellmeter.storage import scratch_path


def scan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the stored totals reports, recomputing each total.

    One row per line whose first three fields are a `phone`, an `up_flow` and a `down_flow`.
    """
    return text.read_totals(spark, restored.restore_report_folder(spark, data_dir))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each log line into one row per field, dropping trailing empty fields.

    `entry_id` identifies the line, and `field_no` is the 0-based field index. Leading and interior empty
    fields are preserved.
    """
    split_lines = parsing.split_fields(tables.log_lines(spark, data_dir))
    return split_lines.select(
        "entry_id", F.posexplode("fields").alias("field_no", "field")
    )


def drop_short_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out log lines that have too few fields to form a record.

    One row per line with a `field_count` of five or more. The reports silently skip shorter lines.
    """
    filtered_lines = parsing.drop_short_lines(
        parsing.split_fields(tables.log_lines(spark, data_dir))
    )
    return filtered_lines.select("entry_id", "field_count", "line")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.with_total(parsing.extract_records(tables.log_lines(spark, data_dir)))


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines with varying field counts into traffic records with a total and prefix bucket.

    One row per valid line, keyed by `entry_id`. Of its `field_count` fields, `phone` is the second,
    `up_flow` the third from the end and `down_flow` the second from the end. `bucket` is null if the
    phone does not start with a three-character number.
    """
    records = parsing.with_prefix_bucket(_read_records(spark, data_dir))
    return records.select("entry_id", "field_count", *TOTALS_COLUMNS, "bucket")


def with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sum of upload and download bytes to each valid log line.

    One row per `entry_id`, with `up_flow`, `down_flow` and `total_flow`.
    """
    return _read_records(spark, data_dir).select(
        "entry_id", "up_flow", "down_flow", "total_flow"
    )


def sum_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the log's traffic per phone.

    One row per phone with a valid line, with `up_flow`, `down_flow` and `total_flow`. No output is
    written.
    """
    return totals.sum_by_phone(_read_records(spark, data_dir))


def with_prefix_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the prefix bucket to each phone's totals, or null if it has none.

    Returns the rows of `sum_by_phone`, with the `bucket` that `traffic_report_by_prefix` would route them to.
    """
    return parsing.with_prefix_bucket(sum_by_phone(spark, data_dir))


def sort_by_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the per-phone totals by descending traffic.

    Returns the rows of `sum_by_phone`, ordered by `total_flow` descending and then by phone.
    """
    return totals.sort_by_total(sum_by_phone(spark, data_dir))


def sort_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the per-phone totals lexicographically by phone.

    Returns the rows of `sum_by_phone` in string order, so "10" precedes "9".
    """
    return totals.sort_by_phone(sum_by_phone(spark, data_dir))


def write_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-phone totals as text and return the written lines.

    One row per `line`, with its `line_pos` across the output files, ordered by file name.
    """
    output_path = scratch_path(spark, "totals")
    reports.write_totals(sum_by_phone(spark, data_dir), output_path)
    return text.read_numbered_lines(spark, output_path).select("line_pos", "line")


def write_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals of phones with a valid prefix, partitioned by bucket, and read them back.

    One row per phone, with its traffic and the `bucket` of the folder it was read from.
    """
    output_path = scratch_path(spark, "totals")
    routable_totals = with_prefix_bucket(spark, data_dir).filter(
        F.col("bucket").isNotNull()
    )
    reports.write_totals(routable_totals, output_path, split_by="bucket")
    return text.read_report(spark, output_path).select(
        F.col("section").cast("int").alias("bucket"), *TOTALS_COLUMNS
    )

"""Queries that run the report jobs.

Each result is read back from the text output. `line_pos` is the 1-based line number across the
output files, ordered by file name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.operators.parsing import extract_records
from cellmeter.operators.totals import TOTALS_COLUMNS, sum_by_phone
from cellmeter.plans import reports
from cellmeter.plans.reports import ReportOptions
from cellmeter.queries import restored
from cellmeter.sources import tables
from cellmeter.sources.text import read_report
from cellmeter.storage import list_entries, scratch_path


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the logs into per-phone totals and a report sorted by descending traffic.

    This is the main job. It reads the logs once, quarantines lines with invalid numbers, and publishes
    the totals twice: sorted by phone, then by traffic. The result is the second report, one row per phone
    with `up_flow`, `down_flow` and `total_flow`. Ties are broken by phone.
    """
    report = reports.traffic_report(
        spark,
        restored.restore_log_folder(spark, data_dir),
        scratch_path(spark, "totals"),
    )
    return read_report(spark, report).select(*TOTALS_COLUMNS, "line_pos")


def sum_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each phone's upload, download and total traffic as a text report sorted by phone.

    One row per phone. `report_line` is the tab-separated output line: phone, up, down and total.
    """
    report = reports.sum_report(
        spark,
        restored.restore_log_folder(spark, data_dir),
        scratch_path(spark, "totals"),
    )
    return read_report(spark, report).select(
        "phone", F.col("line").alias("report_line"), "line_pos"
    )


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the lines of all stored totals reports into one report sorted by descending traffic.

    One row per valid line; phones are not deduplicated. `total_flow` is recomputed because
    a stored total may be stale. Ties are broken by phone and then by `up_flow`.
    """
    report = reports.sort_report(
        spark,
        restored.restore_report_folder(spark, data_dir),
        scratch_path(spark, "totals"),
    )
    return read_report(spark, report).select("line_pos", *TOTALS_COLUMNS)


def traffic_report_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with the totals partitioned by phone prefix bucket.

    One row per phone, read from the output for its `bucket`: 0 for prefixes 130-139, 1 for 150-159, 2 for
    180-189 and 3 for any other number. `line_pos` is the position within the bucket, sorted by phone. Lines
    whose phone does not start with a three-character number are quarantined.
    """
    output_path = scratch_path(spark, "totals")
    reports.traffic_report(
        spark,
        restored.restore_log_folder(spark, data_dir),
        output_path,
        ReportOptions(by_prefix=True),
    )
    return read_report(spark, output_path).select(
        F.col("section").cast("int").alias("bucket"), *TOTALS_COLUMNS, "line_pos"
    )


def traffic_report_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job over the landing area's mix of plain, compressed and corrupt small files.

    The result has the same schema as `traffic_report`. A file that cannot be fully decompressed is quarantined
    and all its lines are excluded. Hidden files are ignored, and files are not deduplicated.
    """
    source_path = restored.restore_landing_folder(spark, data_dir)
    output_path = scratch_path(spark, "totals")
    report = reports.traffic_report(
        spark, source_path, output_path, ReportOptions(check_archives=True)
    )
    return read_report(spark, report).select(*TOTALS_COLUMNS, "line_pos")


def merge_totals_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the monthly totals reports into one sorted report for the whole period.

    One row per phone, sorted by descending traffic, with its totals across all months and the `month_count`
    of reports that contain it.
    """
    folder = restored.restore_report_folder(spark, data_dir)
    month_paths = [f"{folder}/{name}" for name in list_entries(spark, folder)]
    report = reports.merge_reports(
        spark, month_paths or [folder], scratch_path(spark, "merged")
    )
    lines = read_report(spark, report).join(
        spark.read.parquet(f"{report}/{reports.REPORT_COUNTS}"), "phone"
    )
    return lines.select(
        *TOTALS_COLUMNS, F.col("report_count").alias("month_count"), "line_pos"
    )


def balanced_phone_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals range-partitioned by phone into 16 equally sized shards.

    Most phones fall in one prefix bucket, and this skew leaves parallel consumers idle. Shard sizes differ
    by at most one phone, and an index records each shard's first and last phone. One row per phone, with
    its `shard` (0 to 15) and its traffic.
    """
    totals = sum_by_phone(extract_records(tables.log_lines(spark, data_dir)))
    report = reports.shard_report(totals, scratch_path(spark, "shards"))
    return read_report(spark, report).select(
        F.col("section").cast("int").alias("shard"), *TOTALS_COLUMNS
    )

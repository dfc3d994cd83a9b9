"""Helpers that restore archive tables to scratch storage as input for file-based jobs."""

from pyspark.sql import SparkSession

from cellmeter.sources import archive, tables
from cellmeter.storage import scratch_path


def restore_log_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the log as text files and return the folder path."""
    return archive.restore_log(
        tables.log_lines(spark, data_dir), scratch_path(spark, "logs")
    )


def restore_report_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the historical reports into one subfolder per month and return the parent folder path."""
    return archive.restore_reports(
        tables.totals_lines(spark, data_dir), scratch_path(spark, "reports")
    )


def restore_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore each file in the landing area and return the folder path."""
    return archive.restore_files(
        tables.log_files(spark, data_dir), scratch_path(spark, "landing")
    )

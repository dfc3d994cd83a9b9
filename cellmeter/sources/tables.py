"""Schemas and readers for the archive tables, each stored as `NAME.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession

FLOW_RECORDS_SCHEMA = (
    "flow_id bigint, started_at timestamp, phone string, access_point string, ip string, host string, "
    "category string, up_packets bigint, down_packets bigint, up_flow bigint, down_flow bigint, "
    "status int, received_at timestamp"
)
FLOW_COLUMNS = tuple(column.split()[0] for column in FLOW_RECORDS_SCHEMA.split(","))
LOG_LINES_SCHEMA = "entry_id bigint, collector string, file_path string, received_at timestamp, line string"
LOG_FILES_SCHEMA = "file_id bigint, folder string, file_name string, modified_at timestamp, file_bytes binary"
TOTALS_LINES_SCHEMA = (
    "report_line_id bigint, report_month date, file_path string, line string"
)
NUMBER_BLOCKS_SCHEMA = (
    "block_id bigint, prefix string, valid_from date, carrier string, area string"
)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw flow records sent by probes. Only `flow_id` and `received_at` are guaranteed non-null."""
    return _read(spark, data_dir, "flow_records", FLOW_RECORDS_SCHEMA)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw log lines. Rows with the same `file_path` and `received_at` form one delivery."""
    return _read(spark, data_dir, "log_lines", LOG_LINES_SCHEMA)


def log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived landing area files with their raw bytes."""
    return _read(spark, data_dir, "log_files", LOG_FILES_SCHEMA)


def totals_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of historical monthly totals reports."""
    return _read(spark, data_dir, "totals_lines", TOTALS_LINES_SCHEMA)


def number_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps phone prefixes to carrier and home area."""
    return _read(spark, data_dir, "number_blocks", NUMBER_BLOCKS_SCHEMA)

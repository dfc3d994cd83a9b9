"""Flow exports for subscribers and external analysts, deduplicated to the latest received version of each flow."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from cellmeter.plans import exports
from cellmeter.sources.tables import flow_records
from cellmeter.storage import scratch_path

_PROCESS_SECRET = secrets.token_bytes(32)


def itemized_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each phone's monthly statement, with cumulative usage and billable overage in bytes.

    One row per flow, numbered by `item_no` within its phone and `usage_month`. `charged_flow` is what
    its `item_flow` adds to the overage (`running_flow` above 10 MB); a correction can make it negative.
    """
    return exports.write_statements(
        flow_records(spark, data_dir), scratch_path(spark, "statements")
    )


def pseudonymized_export(
    spark: SparkSession, data_dir: str, secret: bytes | None = None
) -> DataFrame:
    """Export flows with pseudonymized phones, hourly timestamps, and rare sites and access points suppressed.

    One row per flow. `site` and `access_point` are null unless at least five phones have used them. If no
    `secret` is given, a random one is used, and pseudonyms are stable only within this process.
    """
    out = scratch_path(spark, "export")
    return exports.write_pseudonymised(
        flow_records(spark, data_dir), out, secret or _PROCESS_SECRET
    )

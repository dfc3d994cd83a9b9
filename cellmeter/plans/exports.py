"""Export flows as subscriber statements and as a pseudonymised table for external analysts."""

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.functions.flows import flow_bytes, all_not_null, site
from cellmeter.functions.times import utc_day, utc_hour
from cellmeter.operators.groups import with_group_aggregates
from cellmeter.operators.ranking import running_sums
from cellmeter.operators.versions import get_latest_versions

ALLOWANCE = 10_000_000
MIN_PHONES = 5
# Side output paths, relative to the main output.
SUMMARY = "_index/summary"
SUPPRESSED = "_index/withheld"
QUARANTINE = "_quarantine/input"


def write_statements(
    records: DataFrame, output_path: str, allowance: int = ALLOWANCE
) -> DataFrame:
    """Publish each phone's monthly flows in time order, partitioned by month, and return the line items.

    Running sums use range partitions, so a pooled number's statement is spread over several tasks. `SUMMARY`
    has one row per statement, and `QUARANTINE` holds the flows without a phone or start time.
    """
    statement_keys = ["usage_month", "phone"]
    is_valid = all_not_null("phone", "started_at")
    versions = records.select(
        "flow_id", "received_at", "phone", "started_at", flow_bytes().alias("item_flow")
    )
    with storage.publishing(records.sparkSession, output_path) as staging_path:
        flows = storage.materialize(get_latest_versions(versions))
        valid_flows = flows.filter(is_valid).withColumn(
            "usage_month", F.trunc(utc_day("started_at"), "month")
        )
        sums = {"item_no": F.lit(1), "running_flow": F.col("item_flow")}
        overage = F.col("running_flow") - allowance
        charged_flow = F.greatest(overage, F.lit(0)) - F.greatest(
            overage - F.col("item_flow"), F.lit(0)
        )
        items = (
            running_sums(valid_flows, statement_keys, ["started_at", "flow_id"], **sums)
            .select(
                "flow_id",
                "phone",
                "usage_month",
                "item_no",
                "started_at",
                "item_flow",
                "running_flow",
            )
            .withColumn("charged_flow", charged_flow)
        )
        order = ["month", "phone", "item_no"]
        partitioned = items.withColumn(
            "month", F.col("usage_month")
        ).repartitionByRange(*order)
        storage.write_parquet(
            partitioned.sortWithinPartitions(*order), staging_path, split_by=["month"]
        )
        reader = records.sparkSession.read.schema(items.schema).option(
            "recursiveFileLookup", True
        )
        summary = (
            reader.parquet(staging_path)
            .groupBy(*statement_keys)
            .agg(
                F.count("*").alias("item_count"),
                F.sum("item_flow").alias("total_flow"),
                F.sum("charged_flow").alias("charged_flow"),
            )
        )
        storage.write_parquet(summary, f"{staging_path}/{SUMMARY}")
        reason = F.when(F.isnull("phone"), "no_phone").otherwise("no_start_time")
        storage.write_parquet(
            flows.filter(~is_valid).withColumn("reason", reason),
            f"{staging_path}/{QUARANTINE}",
        )
    return reader.parquet(output_path)


def _pseudonym(secret: bytes) -> Column:
    """Return the phone's HMAC-SHA-256 via a UDF, since a SQL literal would leak the secret in plans and event logs."""

    def hash_phones(phones: pa.Array) -> pa.Array:
        encoded = phones.dictionary_encode()
        digests = [
            hmac.digest(secret, phone, "sha256").hex()
            for phone in encoded.dictionary.to_pylist()
        ]
        return pa.array(digests, pa.string()).take(encoded.indices)

    return F.arrow_udf(hash_phones, "string")(F.col("phone").cast("binary"))


def write_pseudonymised(
    records: DataFrame, output_path: str, secret: bytes, min_phones: int = MIN_PHONES
) -> DataFrame:
    """Publish and return the flows, with phones pseudonymised and start times truncated to the hour.

    A site or access point with fewer than `min_phones` distinct phones is set to null; `SUPPRESSED`
    records how many of each were suppressed.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    location_cols = ("site", "access_point")
    hour = utc_hour("started_at").alias("hour_start")
    versions = records.withColumn("site", site()).select(
        "flow_id", "phone", hour, *location_cols, "up_flow", "down_flow", "received_at"
    )
    with storage.publishing(records.sparkSession, output_path) as staging_path:
        flows = storage.materialize(
            get_latest_versions(versions).drop("received_at").fillna("", location_cols)
        )
        for name in location_cols:
            is_shown = (F.count_distinct("phone") >= min_phones) & (F.col(name) != "")
            flows = storage.materialize(
                with_group_aggregates(
                    flows, [name], "flow_id", **{f"{name}_shown": is_shown}
                )
            )
        masked = flows.withColumns(
            {
                name: F.when(F.col(f"{name}_shown"), F.col(name))
                for name in location_cols
            }
        )
        export = masked.select(
            "flow_id",
            _pseudonym(secret).alias("pseudonym"),
            "hour_start",
            *location_cols,
            "up_flow",
            "down_flow",
        )
        storage.write_parquet(export, staging_path)
        count_exprs = [
            f"count(DISTINCT if({name}_shown, NULL, nullif({name}, ''))) AS {name}s"
            for name in location_cols
        ]
        storage.write_parquet(
            flows.selectExpr(*count_exprs), f"{staging_path}/{SUPPRESSED}"
        )
    return records.sparkSession.read.schema(export.schema).parquet(output_path)

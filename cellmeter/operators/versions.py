"""Deduplicate the versions of a flow sent by probes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.operators.ranking import top_rows


def get_earliest_versions(records: DataFrame) -> DataFrame:
    """Return the earliest row for each flow. Each task deduplicates locally before the shuffle."""
    return top_rows(records, ["flow_id"], [F.asc("received_at")], 1, "version").drop(
        "version"
    )


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest row for each flow, including any null values."""
    return top_rows(records, ["flow_id"], [F.desc("received_at")], 1, "version").drop(
        "version"
    )


def filter_to_key_range(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter stored rows to the batch's key range, ahead of a join with the batch.

    If keys increase over time, Parquet statistics let Spark skip most of the history.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    return stored.filter(F.col(key).between(min_key, max_key))


def split_by_batch_keys(
    stored: DataFrame, batch_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into those matching `batch_keys` and the rest. Neither is shuffled if Spark broadcasts the keys."""
    return stored.join(batch_keys, batch_keys.columns, "semi"), stored.join(
        batch_keys, batch_keys.columns, "anti"
    )


def deduplicate_new_flows(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the earliest row for each flow in the batch whose `flow_id` is not in `seen`."""
    return get_earliest_versions(batch).join(
        filter_to_key_range(seen.select("flow_id"), batch, "flow_id"), "flow_id", "anti"
    )

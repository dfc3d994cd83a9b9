"""Impute missing download byte counts from packet counts, so that totals are not understated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.flows import all_not_null
from cellmeter.operators.versions import get_latest_versions
from cellmeter.storage import materialize


def estimate_missing_bytes(records: DataFrame) -> DataFrame:
    """Return the category's bytes-per-packet rate and the estimated bytes for each flow with a null `down_flow`.

    The rate is the least-squares slope through the origin, fitted on the latest version of each flow.
    Categories with no training data fall back to the global slope.
    """
    category = F.coalesce("category", F.lit("")).alias("category")
    flows = get_latest_versions(
        records.select("flow_id", "received_at", category, "down_packets", "down_flow")
    )
    # Cast to double because the sums of products can overflow 64-bit integers.
    packets = F.col("down_packets").cast("double")
    training_packets = F.when((packets > 0) & (F.col("down_flow") >= 0), packets)
    # In a single pass, aggregate the training flows by category and keep each flow to impute as its own group.
    missing_flow_key = F.when(
        F.col("down_flow").isNull(), F.struct("flow_id", "down_packets")
    ).alias("lost")
    aggregates = materialize(
        flows.groupBy("category", missing_flow_key).agg(
            F.sum(training_packets * F.col("down_flow")).alias("products"),
            F.sum(training_packets * packets).alias("squares"),
        )
    )
    slopes = aggregates.filter(all_not_null("squares")).select(
        "category", (F.col("products") / F.col("squares")).alias("slope")
    )
    rate = F.coalesce(
        "slope", aggregates.agg(F.sum("products") / F.sum("squares")).scalar()
    )
    return (
        aggregates.filter(all_not_null("lost"))
        .select("category", "lost.*")
        .join(slopes, "category", "left")
        .select(
            "flow_id",
            rate.alias("bytes_per_packet"),
            (rate * packets).alias("estimated_down_flow"),
        )
    )

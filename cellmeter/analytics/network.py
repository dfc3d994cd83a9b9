"""Load on gateways and access points, and the movement of phones between them. Times are UTC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.flows import flow_bytes, all_not_null, network
from cellmeter.functions.measures import ceil_div, max_by_weight, sum_or_zero, totals
from cellmeter.functions.text import null_if_empty
from cellmeter.functions.times import DAY, MINUTE, shifted, time_slot, utc_day, utc_hour
from cellmeter.operators.graph import connected_components
from cellmeter.operators.groups import with_group_aggregates
from cellmeter.operators.timeline import find_transitions
from cellmeter.operators.totals import with_total
from cellmeter.storage import materialize

BILLING_SLOT_SECONDS = 5 * MINUTE
ONLINE_TIMEOUT_SECONDS = 5 * MINUTE
CUBE_DIMENSIONS = {"network": 4, "category": 2, "status": 1}


def _drop_missing_access_points(records: DataFrame) -> DataFrame:
    return records.filter(F.col("access_point") != "")


def traffic_cube(records: DataFrame) -> DataFrame:
    """Aggregate records, distinct phones and traffic for every grouping set of network, category and status.

    `rolled_up` is a bitmask of the rolled-up `CUBE_DIMENSIONS`, which distinguishes a subtotal from a null
    value. Spark's `cube` would expand each record eight times for an exact distinct count. Here only pre-aggregated
    rows are expanded, and shuffles are keyed by cube cell and phone, so pooled numbers do not cause skew.
    """
    sums = totals("record_count", "up_flow", "down_flow")
    cube_keys = ["rolled_up", *CUBE_DIMENSIONS]
    masked_dims = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in CUBE_DIMENSIONS.items()
    }
    cube = (
        records.withColumns(
            {
                "network": network(),
                "category": null_if_empty(F.col("category")),
                "record_count": F.lit(1),
            }
        )
        .groupBy(*CUBE_DIMENSIONS, "phone")
        .agg(*sums)
        .withColumn(
            "rolled_up",
            F.explode(F.sequence(F.lit(0), F.lit(sum(CUBE_DIMENSIONS.values())))),
        )
        .withColumns(masked_dims)
        .groupBy(*cube_keys, "phone")
        .agg(*sums)
        .groupBy(*cube_keys)
        .agg(F.count("phone").alias("phone_count"), *sums)
    )
    return with_total(
        cube.select(*cube_keys, "record_count", "phone_count", "up_flow", "down_flow")
    )


def busy_hours(records: DataFrame) -> DataFrame:
    """Find the clock hour in which each access point carried the most bytes; ties go to the earliest."""
    hourly_stats = (
        _drop_missing_access_points(records)
        .filter(all_not_null("started_at"))
        .groupBy("access_point", utc_hour("started_at").alias("busy_hour"))
        .agg(
            F.sum(flow_bytes()).alias("busy_flow"),
            F.count_distinct("phone").alias("busy_phones"),
        )
    )
    access_point_stats = hourly_stats.groupBy("access_point").agg(
        max_by_weight(
            F.struct("busy_hour", "busy_flow", "busy_phones"), F.col("busy_flow")
        ).alias("busiest"),
        F.count("*").alias("active_hours"),
        F.sum("busy_flow").alias("total_flow"),
    )
    return access_point_stats.select(
        "access_point", "busiest.*", "active_hours", "total_flow"
    )


def gateway_p95_load(records: DataFrame) -> DataFrame:
    """Compute each gateway's monthly 95th-percentile and peak load over five-minute slots.

    Idle slots count as zero load. No rows are generated for them; instead, the ascending rank of each
    non-negative slot is offset by the number of idle slots.
    """
    month_keys = ["ip", "log_month", "slot_count"]
    log_day = utc_day("started_at")
    slot_loads = (
        records.filter(all_not_null("ip", "started_at"))
        .groupBy(
            "ip",
            F.trunc(log_day, "month").alias("log_month"),
            time_slot("started_at", BILLING_SLOT_SECONDS),
        )
        .agg(F.sum(flow_bytes()).alias("load"))
        .withColumn(
            "slot_count",
            F.dayofmonth(F.last_day("log_month")) * (DAY // BILLING_SLOT_SECONDS),
        )
    )
    month_window = Window.partitionBy(*month_keys)
    idle_count = F.col("slot_count") - F.count("*").over(month_window)
    load_rank = F.row_number().over(month_window.orderBy("load")) + F.when(
        F.col("load") < 0, 0
    ).otherwise(idle_count)
    is_p95 = F.col("place") == ceil_div(F.col("slot_count") * 95, 100)
    return (
        slot_loads.withColumn("place", load_rank)
        .groupBy(*month_keys)
        .agg(
            F.count("*").cast("int").alias("used_slots"),
            sum_or_zero(F.when(is_p95, F.col("load"))).alias("p95_flow"),
            sum_or_zero(
                F.when(F.col("place") == F.col("slot_count"), F.col("load"))
            ).alias("peak_flow"),
        )
    )


def peak_concurrent_phones(records: DataFrame) -> DataFrame:
    """Find each gateway's daily peak of concurrent phones, measured at record starts, and when it first occurred.

    A record keeps its phone online for five minutes. Within a five-minute slot, a phone therefore has at
    most one start event (its first record) and one end event (the expiry of its last record in the previous
    slot). A sweep line runs over each slot independently, which spreads a busy gateway over many tasks.
    """
    started_at = F.col("started_at")
    null_ts = F.lit(None).cast("timestamp")
    events = F.stack(
        F.lit(2),
        started_at,
        null_ts,
        null_ts,
        shifted(started_at, ONLINE_TIMEOUT_SECONDS),
    ).alias("start", "end")
    # If a phone is still online at its next start event, end the previous interval there to avoid double counting.
    interval_end = F.when(all_not_null("end"), F.least("end", "start"))
    slot_window = Window.partitionBy("ip", "slot").orderBy("at")
    full_slot_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        records.filter(all_not_null("ip", "phone", "started_at"))
        .select("ip", "phone", events)
        .groupBy(
            "ip",
            "phone",
            time_slot(F.coalesce("start", "end"), ONLINE_TIMEOUT_SECONDS).alias("slot"),
        )
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select(
            "ip",
            "slot",
            F.explode(F.create_map(F.lit(1), "start", F.lit(-1), interval_end)).alias(
                "step", "at"
            ),
        )
        .filter(all_not_null("at"))
        .withColumn(
            "online",
            F.count_if(F.col("step") < 0).over(full_slot_window)
            + F.sum("step").over(slot_window),
        )
        .filter(F.col("step") > 0)
        .groupBy("ip", utc_day("at").alias("log_day"), "online")
        .agg(F.min("at").alias("at"))
        .groupBy("ip", "log_day")
        .agg(
            F.max("online").alias("peak_phones"),
            F.max_by("at", "online").alias("peak_at"),
        )
    )


def _access_point_moves(records: DataFrame) -> DataFrame:
    return find_transitions(
        _drop_missing_access_points(records).filter(
            all_not_null("phone", "started_at")
        ),
        F.col("access_point"),
    )


def handovers(records: DataFrame) -> DataFrame:
    """Count handovers and distinct phones for each pair of source and target access points."""
    by_pair = _access_point_moves(records).groupBy(
        F.col("source").alias("from_point"), F.col("target").alias("to_point")
    )
    return by_pair.agg(
        F.count("*").alias("handover_count"),
        F.count_distinct("phone").alias("phone_count"),
    )


def roaming_zones(records: DataFrame, min_phones: int = 2) -> DataFrame:
    """Group access points into connected components, using handover edges with at least `min_phones` phones."""
    edges = (
        _access_point_moves(records)
        .groupBy(
            F.least("source", "target").alias("source"),
            F.greatest("source", "target").alias("target"),
        )
        .agg(F.count_distinct("phone").alias("phones"))
        .filter(F.col("phones") >= min_phones)
    )
    components = connected_components(edges).withColumnRenamed("node", "access_point")
    nodes = materialize(
        _drop_missing_access_points(records)
        .groupBy("access_point")
        .agg(F.sum(flow_bytes()).alias("bytes"))
        .join(components, "access_point", "left")
        .withColumn("zone_name", F.coalesce("component", "access_point"))
    )
    enriched = with_group_aggregates(
        nodes,
        ["zone_name"],
        "access_point",
        zone_size=F.count("*"),
        zone_flow=F.sum("bytes"),
    )
    return enriched.select("access_point", "zone_name", "zone_size", "zone_flow")

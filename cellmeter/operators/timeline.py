"""Sessionization and transitions along each key's timeline, robust to skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.measures import totals
from cellmeter.functions.times import HOUR, MINUTE, shifted, time_slot

# The maximum inactivity gap, in seconds, within a phone's session.
SESSION_GAP = 30 * MINUTE


def aggregate_activity_spans(
    records: DataFrame, keys: Sequence[str], gap: int, *aggregates: Column
) -> DataFrame:
    """Aggregate records into one span, `first_at` to `last_at`, per key and time slot of `gap` seconds.

    Rows in one slot cannot be more than `gap` apart, so no session boundary is lost. The output per
    key is bounded by the number of time slots, however many input rows the key has.
    """
    bounds = [
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"),
    ]
    return (
        records.groupBy(*keys, time_slot("started_at", gap).alias("cell"))
        .agg(*bounds, *aggregates)
        .drop("cell")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` seconds apart, summing `sum_cols`.

    `span_no` numbers a key's merged spans from 1 in time order.
    """
    key_window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col("first_at") <= shifted(max_previous_end, gap)
    return (
        spans.withColumn("opens", F.when(is_within_gap, 0).otherwise(1))
        .withColumn("span_no", F.sum("opens").over(key_window))
        .groupBy(*keys, "span_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *totals(*sum_cols)
        )
    )


def find_transitions(
    records: DataFrame,
    location: Column,
    gap: int = SESSION_GAP,
    slot_seconds: int = 2 * HOUR,
) -> DataFrame:
    """Return `phone`, `source` and `target` for consecutive rows of a phone whose `location` differs.

    Rows are ordered by start time, flow ID and arrival time, and must be at most `gap` seconds apart.
    They are deduplicated first, and each timeline is partitioned into slots of `slot_seconds`, which
    spreads a hot key such as a pooled number over many tasks. Rows in the last `gap` seconds of a slot
    are replicated into the next slot to serve as predecessors there.
    """
    order = ["started_at", "flow_id", "received_at"]
    own_slot = time_slot("started_at", slot_seconds)
    slots = F.sequence(own_slot, time_slot(shifted("started_at", gap), slot_seconds))
    slot_window = Window.partitionBy("phone", "piece").orderBy(*order)
    return (
        records.select("phone", *order, location.alias("target"))
        .distinct()
        .withColumn("piece", F.explode(slots))
        .withColumns(
            {
                "source": F.lag("target").over(slot_window),
                "left_at": F.lag("started_at").over(slot_window),
            }
        )
        .filter(F.col("piece") == own_slot)
        .filter(
            (F.col("source") != F.col("target"))
            & (F.col("started_at") <= shifted("left_at", gap))
        )
        .select("phone", "source", "target")
    )

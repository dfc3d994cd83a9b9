"""Per-phone network usage over time, computed from flow records. Days and weeks are in UTC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.flows import flow_bytes, all_not_null, site
from cellmeter.functions.measures import max_by_weight, int_div, totals
from cellmeter.functions.text import null_if_empty
from cellmeter.functions.times import utc_day
from cellmeter.operators.timeline import (
    SESSION_GAP,
    aggregate_activity_spans,
    merge_spans,
)


def daily_usage(records: DataFrame) -> DataFrame:
    """Sum bytes per phone and day, so downstream windows process one row per day even for high-volume phones."""
    grouped = records.filter(all_not_null("phone", "started_at")).groupBy(
        "phone", utc_day("started_at").alias("log_day")
    )
    return grouped.agg(F.sum(flow_bytes()).alias("day_flow"))


def rolling_usage(records: DataFrame) -> DataFrame:
    """Compute trailing seven-day and month-to-date totals for each phone and active day."""
    phone_window = Window.partitionBy("phone").orderBy(F.unix_date("log_day"))
    week_window = phone_window.rangeBetween(-6, 0)
    month_window = Window.partitionBy("phone", F.trunc("log_day", "month")).orderBy(
        "log_day"
    )
    return daily_usage(records).withColumns(
        {
            "week_flow": F.sum("day_flow").over(week_window),
            "active_days": F.count("*").over(week_window).cast("int"),
            "month_flow": F.sum("day_flow").over(month_window),
        }
    )


def usage_spikes(
    records: DataFrame, mad_threshold: float = 6, min_days: int = 7
) -> DataFrame:
    """Find days with usage more than `mad_threshold` median absolute deviations above the phone's daily median."""
    phone_window = Window.partitionBy("phone")
    return (
        daily_usage(records)
        .withColumns(
            {
                "days": F.count("*").over(phone_window),
                "median_flow": F.median("day_flow").over(phone_window),
            }
        )
        .filter(F.col("days") >= min_days)
        .withColumn(
            "spread",
            F.median(F.abs(F.col("day_flow") - F.col("median_flow"))).over(
                phone_window
            ),
        )
        .filter(
            (F.col("spread") > 0)
            & (
                F.col("day_flow")
                > F.col("median_flow") + mad_threshold * F.col("spread")
            )
        )
        .drop("days")
    )


def phone_sessions(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize each phone's records, starting a new session after more than `gap` seconds of inactivity."""
    aggregates = [
        F.count("*").alias("record_count"),
        F.sum(flow_bytes()).alias("total_flow"),
    ]
    spans = aggregate_activity_spans(
        records.filter(all_not_null("phone", "started_at")), ["phone"], gap, *aggregates
    )
    sessions = merge_spans(spans, ["phone"], gap, ["record_count", "total_flow"])
    return sessions.withColumnRenamed("span_no", "session_no")


def phone_profiles(records: DataFrame) -> DataFrame:
    """Profile each phone by volume, active days, distinct sites, top category and most frequent access point.

    Grouping sets cover all four dimensions in one scan, and both steps use partial aggregation before the shuffle.
    """
    dimensions = {
        "day": utc_day("started_at"),
        "site": null_if_empty(site()),
        "category": null_if_empty(F.col("category")),
        "access_point": null_if_empty(F.col("access_point")),
    }
    dimension_totals = (
        records.filter(all_not_null("phone"))
        .withColumns(dimensions | {"bytes": flow_bytes()})
        .groupingSets(
            [["phone", dimension] for dimension in dimensions], "phone", *dimensions
        )
        .agg(
            F.count("*").alias("rows"),
            *totals("bytes"),
            (F.grouping("day") == 0).alias("is_by_day")
        )
    )
    return dimension_totals.groupBy("phone").agg(
        F.sum(F.when(F.col("is_by_day"), F.col("rows"))).alias("record_count"),
        F.sum(F.when(F.col("is_by_day"), F.col("bytes"))).alias("total_flow"),
        F.count("day").cast("int").alias("active_days"),
        F.count("site").alias("site_count"),
        max_by_weight(F.col("category"), F.col("bytes")).alias("top_category"),
        max_by_weight(F.col("access_point"), F.col("rows")).alias("home_access_point"),
    )


def weekly_retention(records: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping phones by the week they were first seen. Weeks start on Monday."""
    week = F.trunc(utc_day("started_at"), "week").alias("week")
    weeks_since = int_div(F.datediff("week", "cohort_week"), 7).cast("int")
    cohort_size = F.max("active_phones").over(Window.partitionBy("cohort_week"))
    return (
        records.filter(all_not_null("phone", "started_at"))
        .groupBy("phone", week)
        .agg(F.sum(flow_bytes()).alias("total_flow"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("phone")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_phones"), *totals("total_flow"))
        .withColumn("retention", F.col("active_phones") / cohort_size)
    )

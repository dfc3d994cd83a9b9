"""Views of the per-phone totals: by prefix, by subscriber, by feed, by rank and month over month."""

from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.flows import flow_bytes, all_not_null
from cellmeter.functions.measures import ceil_div, totals
from cellmeter.functions.phones import NO_BUCKET, clean_phone, phone_prefix
from cellmeter.operators.parsing import with_prefix_bucket
from cellmeter.operators.ranking import running_sums, top_rows
from cellmeter.operators.totals import TOTALS_COLUMNS, total_desc_order, with_total
from cellmeter.storage import materialize


def _assign_buckets(phone_totals: DataFrame) -> DataFrame:
    return with_prefix_bucket(phone_totals).fillna({"bucket": NO_BUCKET})


def prefix_rollup(phone_totals: DataFrame) -> DataFrame:
    """Count phones and sum traffic at three grains: prefix, bucket and grand total."""
    grain = (
        F.when(F.grouping("bucket") == 1, "all")
        .when(F.grouping("prefix") == 1, "bucket")
        .otherwise("prefix")
    )
    # Add a placeholder row because Spark's rollup omits the grand total for empty input.
    placeholder = phone_totals.sparkSession.range(1).toDF("placeholder")
    rolled_up = (
        _assign_buckets(phone_totals)
        .withColumn("prefix", phone_prefix(F.col("phone")))
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup("bucket", "prefix")
        .agg(
            grain.alias("grain"),
            F.count_if(F.isnull("placeholder")).alias("phone_count"),
            *totals("up_flow", "down_flow"),
        )
        .filter((F.col("phone_count") > 0) | (F.col("grain") == "all"))
    )
    return with_total(
        rolled_up.select(
            "grain", "bucket", "prefix", "phone_count", "up_flow", "down_flow"
        )
    )


def top_phones_per_bucket(phone_totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` phones by traffic in each bucket, including ties.

    Ranks are computed over distinct totals to avoid skew when many phones are tied.
    """
    phones = with_prefix_bucket(phone_totals).filter(F.col("bucket").isNotNull())
    top_totals = top_rows(
        phones.groupBy("bucket", "total_flow").count(),
        ["bucket"],
        [F.desc("total_flow")],
        top_n,
        "level",
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("level")
    )
    ranks = top_totals.withColumn(
        "bucket_rank", (cumulative_count - F.col("count") + 1).cast("int")
    )
    # Safe to broadcast: at most `top_n` rows for each of the four buckets.
    top_ranks = F.broadcast(ranks.filter(F.col("bucket_rank") <= top_n))
    return phones.join(top_ranks, ["bucket", "total_flow"]).select(
        "bucket", "bucket_rank", *TOTALS_COLUMNS
    )


def subscriber_totals(phone_totals: DataFrame) -> DataFrame:
    """Aggregate totals by normalized phone number."""
    by_number = phone_totals.groupBy(clean_phone(F.col("phone")).alias("clean_phone"))
    return with_total(
        by_number.agg(F.count("*").alias("spellings"), *totals("up_flow", "down_flow"))
    )


def feed_totals(**feeds: DataFrame) -> DataFrame:
    """Sum traffic per phone across feeds with `phone`, `up_flow` and `down_flow` columns, in one shuffle.

    Each feed's subtotal is a column named after its keyword argument, and `total_flow` is their sum.
    """
    feed_dfs = [
        df.select("phone", flow_bytes().alias(name)) for name, df in feeds.items()
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_dfs
    )
    by_phone = (
        unioned.filter(all_not_null("phone")).groupBy("phone").agg(*totals(*feeds))
    )
    return by_phone.withColumn("total_flow", sum(map(F.col, feeds)))


def usage_percentiles(
    phone_totals: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the phone totals in each bucket."""
    histogram = _assign_buckets(phone_totals).groupBy("bucket", "total_flow").count()
    cumulative_counts = running_sums(
        histogram, ["bucket"], ["total_flow"], phones=F.col("count")
    )
    percentile_exprs = [
        F.min(
            F.when(
                F.col("phones") * 100 >= F.col("phones_overall") * percentile,
                F.col("total_flow"),
            )
        )
        for percentile in percentiles
    ]
    return cumulative_counts.groupBy("bucket").agg(
        F.sum("count").alias("phone_count"),
        *[
            expr.alias(f"p{percentile}_flow")
            for percentile, expr in zip(percentiles, percentile_exprs)
        ],
        F.max("total_flow").alias("max_flow"),
    )


def usage_concentration(phone_totals: DataFrame) -> DataFrame:
    """Compute the cumulative share of total traffic, with phones in descending order of traffic."""
    phones = phone_totals.select("phone", "total_flow")
    ranked = running_sums(
        phones,
        [],
        total_desc_order(),
        phone_pos=F.lit(1),
        running_flow=F.col("total_flow"),
    )
    top_percent = ceil_div(F.col("phone_pos") * 100, F.col("phone_pos_overall"))
    return ranked.select(
        "phone",
        "total_flow",
        "phone_pos",
        "running_flow",
        F.try_divide("running_flow", "running_flow_overall").alias("running_share"),
        top_percent.cast("int").alias("top_percent"),
    )


def rank_changes(report_entries: DataFrame) -> DataFrame:
    """Compare each phone's total and rank in every `report_month` with the previous reported month."""
    by_month = with_total(report_entries).groupBy("report_month", "phone")
    monthly_totals = materialize(by_month.agg(*totals("total_flow")))
    histogram = monthly_totals.groupBy("report_month", "total_flow").count()
    ranks = running_sums(
        histogram, ["report_month"], [F.desc("total_flow")], phones=F.col("count")
    ).select(
        "report_month",
        "total_flow",
        (F.col("phones") - F.col("count") + 1).alias("phone_rank"),
    )

    # Each month appears in up to two comparisons: once as the current month and once as the previous month.
    months = sorted(
        month for (month,) in monthly_totals.select("report_month").distinct().collect()
    )
    month_pairs = [
        (month, current)
        for previous, current in pairwise(months)
        for month in (previous, current)
    ]
    schema = pa.schema({"report_month": pa.date32(), "compared_in": pa.date32()})
    month_pairs = monthly_totals.sparkSession.createDataFrame(
        pa.table(list(zip(*month_pairs)) or [[], []], schema=schema)
    )

    is_current_month = F.col("report_month") == F.col("compared_in")
    compared = (
        monthly_totals.join(ranks, ["report_month", "total_flow"])
        .join(month_pairs, "report_month")
        .groupBy("compared_in", "phone")
        .agg(
            F.max(F.when(is_current_month, F.col("total_flow"))).alias("total_flow"),
            F.max(F.when(is_current_month, F.col("phone_rank"))).alias("phone_rank"),
            F.max(F.when(~is_current_month, F.col("total_flow"))).alias(
                "previous_flow"
            ),
            F.max(F.when(~is_current_month, F.col("phone_rank"))).alias(
                "previous_rank"
            ),
        )
    )
    movement = (
        F.when(F.col("previous_rank").isNull(), "new")
        .when(F.col("phone_rank").isNull(), "gone")
        .when(F.col("phone_rank") < F.col("previous_rank"), "up")
        .when(F.col("phone_rank") > F.col("previous_rank"), "down")
        .otherwise("same")
    )
    return compared.withColumnRenamed("compared_in", "report_month").withColumn(
        "movement", movement
    )

"""Traffic attribution to carriers and home areas, using the phone prefix registry."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.functions.measures import totals
from cellmeter.functions.text import safe_folder_name
from cellmeter.functions.times import utc_day
from cellmeter.operators.totals import with_total

UNKNOWN_AREA = "(none)"


def _build_validity_periods(number_blocks: DataFrame) -> DataFrame:
    """Build non-overlapping validity periods per prefix, keeping the highest `block_id` for each start date."""
    holder = F.max_by(F.struct("carrier", "area"), "block_id").alias("holder")
    assignments = number_blocks.groupBy("prefix", "valid_from").agg(holder)
    valid_until = F.lead("valid_from").over(
        Window.partitionBy("prefix").orderBy("valid_from")
    )
    return assignments.withColumn("valid_until", valid_until)


def _join_on_prefix(
    daily_totals: DataFrame, periods: DataFrame, prefix_length: int
) -> DataFrame:
    """Fill null `holder` values with a point-in-time join on the phone's first `prefix_length` characters."""
    join_condition = (
        (F.substring("phone", 1, prefix_length) == F.col("prefix"))
        & (F.col("valid_from") <= F.col("day"))
        & (F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until")))
    )
    joined = daily_totals.join(
        periods.withColumnRenamed("holder", "listed"), join_condition, "left"
    )
    return joined.withColumn("holder", F.coalesce("holder", "listed")).select(
        *daily_totals.columns
    )


def phone_totals_by_area(records: DataFrame, number_blocks: DataFrame) -> DataFrame:
    """Aggregate traffic per carrier, area and phone, using the longest prefix match valid on each record's day.

    Records are pre-aggregated per phone and day, then equi-joined to the registry once per prefix length,
    longest first. Each join matches at most one entry per row. The registry is materialized first, so
    Spark knows its size and broadcasts it only if it is small enough.
    """
    periods = storage.materialize(_build_validity_periods(number_blocks))
    (prefix_lengths,) = periods.agg(F.collect_set(F.length("prefix"))).first()
    day = utc_day(F.coalesce("started_at", "received_at")).alias("day")
    daily_totals = records.groupBy("phone", day).agg(
        F.count("*").alias("record_count"), *totals("up_flow", "down_flow")
    )
    enriched = daily_totals.withColumn(
        "holder", F.lit(None).cast(periods.schema["holder"].dataType)
    )
    for prefix_length in sorted(prefix_lengths, reverse=True):
        enriched = _join_on_prefix(enriched, periods, prefix_length)
    holder_cols = [
        F.coalesce(F.col("holder")[name], F.lit(UNKNOWN_AREA)).alias(name)
        for name in ("carrier", "area")
    ]
    return with_total(
        enriched.groupBy(*holder_cols, "phone").agg(
            *totals("record_count", "up_flow", "down_flow")
        )
    )


def write_partitioned_by_area(phone_totals: DataFrame, output_path: str) -> DataFrame:
    """Write `phone_totals_by_area` partitioned by area and read it back. The files keep the unsanitized `area`."""
    spark = phone_totals.sparkSession
    with storage.publishing(spark, output_path) as staging_path:
        rebalanced = phone_totals.withColumn(
            "area_name", safe_folder_name(F.col("area"))
        ).hint("rebalance", "area_name")
        storage.write_parquet(rebalanced, staging_path, split_by=["area_name"])
    return spark.read.schema(phone_totals.schema).parquet(
        output_path, recursiveFileLookup=True
    )


def area_totals(phone_totals: DataFrame) -> DataFrame:
    """Aggregate `phone_totals_by_area` per carrier and area."""
    counts = [*totals("record_count"), F.count("phone").alias("phone_count")]
    return with_total(
        phone_totals.groupBy("carrier", "area").agg(
            *counts, *totals("up_flow", "down_flow")
        )
    )

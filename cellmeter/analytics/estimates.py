"""Approximate aggregations over compact, mergeable sketches, for queries that do not need exact results."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.flows import flow_bytes, all_not_null
from cellmeter.functions.times import utc_day
from cellmeter.operators.parsing import extract_records
from cellmeter.operators.ranking import running_sums, top_rows

# Base-2 logarithms of the sketch sizes. Both give a standard error under 1%.
HLL_BITS = 14
THETA_BITS = 14
# A block of full sketches takes about 6 MB.
SKETCHES_PER_BLOCK = 64
# With this many counters, a phone's weight is underestimated by at most 0.1% of the total weight.
HEAVY_HITTER_COUNTERS = 999
SAMPLE_THRESHOLD = 1_000_000


def _phone_hash() -> Column:
    """Hash the phone number so that empty strings, which sketches ignore, are still counted."""
    return F.xxhash64("phone")


def build_phone_sketches(records: DataFrame) -> DataFrame:
    """Compute a record count and a HyperLogLog sketch of phones per gateway and day."""
    by_day = records.filter(all_not_null("ip", "phone", "started_at")).groupBy(
        "ip", utc_day("started_at").alias("log_day")
    )
    return by_day.agg(
        F.count("*").alias("record_count"),
        F.hll_sketch_agg(_phone_hash(), HLL_BITS).alias("sketch"),
    )


def estimate_active_phones(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct phones per gateway from the output of `build_phone_sketches`."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("ip", F.date_add("log_day", "age").alias("log_day"))
        .agg(
            F.sum(F.when(is_current_day, F.col("record_count"))).alias("record_count"),
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_current_day, F.col("sketch")))
            ).alias("day_phones"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_phones"),
        )
        .filter(all_not_null("record_count"))
    )


def estimate_flow_quantiles(
    records: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate flow size percentiles per category, with a rank error of at most 0.05%."""
    flow_size = F.col("up_flow") + F.col("down_flow")
    estimates = F.percentile_approx(
        flow_size, [percentile / 100 for percentile in percentiles], accuracy=2000
    )
    return (
        records.filter(all_not_null("up_flow", "down_flow"))
        .groupBy(F.coalesce("category", F.lit("")).alias("category"))
        .agg(
            F.count("*").alias("record_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("at"),
        )
        .select(
            "category", "record_count", F.explode("at").alias("pct", "flow_estimate")
        )
        .select("category", "pct", "record_count", "flow_estimate")
    )


def build_heavy_hitter_summaries(
    log_lines: DataFrame, max_counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Summarize each collector's log as its exact total weight, `all_flow`, and at most `max_counters` phone weights.

    These are the mergeable Misra-Gries summaries of Agarwal et al. (2012). Each partition is summarized
    map-side, so the shuffle does not grow with the number of phones. A weight is underestimated by at most
    `all_flow / (max_counters + 1)`. Negative corrections are ignored.
    """
    # A row with a null phone holds the collector's total weight.
    schema = pa.schema(
        {"collector": pa.string(), "phone": pa.string(), "weight": pa.int64()}
    )

    def compact_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        """Sum per phone, subtract each collector's (`max_counters` + 1)-th largest phone weight, and keep positives."""
        by_phone = pa.Table.from_batches(batches, schema).group_by(
            ["collector", "phone"], use_threads=False
        )
        summed = by_phone.aggregate([("weight", "sum")]).rename_columns(schema.names)
        ranked = summed.sort_by([("collector", "ascending"), ("weight", "descending")])
        min_rank, max_rank = (
            pc.rank(ranked["collector"], tiebreaker=method).to_numpy().astype(int)
            for method in ("min", "max")
        )
        weights = ranked["weight"].to_numpy()
        cutoff_index = min_rank + max_counters
        should_decrement = (cutoff_index < max_rank) & ranked[
            "phone"
        ].is_valid().to_numpy()
        weights = weights - weights.take(cutoff_index, mode="clip") * should_decrement
        return (
            ranked.set_column(2, "weight", pa.array(weights))
            .filter(weights > 0)
            .to_batches()
        )

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            collectors, phones, weights = batch.columns
            buffer += [
                pa.record_batch([collectors, keys, weights], schema)
                for keys in (phones, pa.nulls(len(batch)))
            ]
            if len(buffer) > 100:
                buffer = compact_batches(buffer)
        if buffer:
            yield from compact_batches(buffer)

    weighted_records = extract_records(log_lines).select(
        "collector", "phone", flow_bytes().alias("weight")
    )
    merged = (
        weighted_records.filter(F.col("weight") > 0)
        .mapInArrow(
            summarize_partition, "collector string, phone string, weight bigint"
        )
        .groupBy("collector", "phone")
        .agg(F.sum("weight").alias("weight"))
    )
    top_counters = top_rows(
        merged,
        ["collector"],
        [F.desc("weight"), F.asc_nulls_first("phone")],
        max_counters + 1,
        "place",
    )
    return top_counters.groupBy("collector").agg(
        F.max("weight").alias("all_flow"),
        F.collect_list(
            F.when(all_not_null("phone"), F.struct("phone", "weight"))
        ).alias("counters"),
    )


def find_heavy_hitters(summaries: DataFrame, share_denominator: int = 250) -> DataFrame:
    """Return the phones whose estimated share of all traffic is at least 1 / `share_denominator`.

    `summaries` is the output of `build_heavy_hitter_summaries`. With the defaults, the result includes
    every phone with at least 0.5% of all traffic, and none with under 0.4%.
    """
    all_flow = summaries.agg(F.sum("all_flow")).scalar()
    return (
        summaries.select(F.inline("counters"))
        .groupBy("phone")
        .agg(F.sum("weight").alias("flow_estimate"))
        .withColumn("all_flow", all_flow)
        .filter(
            F.col("flow_estimate").cast("decimal(20)") * share_denominator
            >= F.col("all_flow")
        )
    )


def estimate_category_overlap(
    records: DataFrame, block_size: int = SKETCHES_PER_BLOCK
) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of categories.

    Records are aggregated to one theta sketch per category. Sketches are grouped into blocks, with one join key
    per pair of blocks, so a sketch is shuffled once per block and the pairwise work is linear in the output size.
    """
    sketches = (
        records.filter(all_not_null("phone") & (F.col("category") != ""))
        .groupBy("category")
        .agg(F.theta_sketch_agg(_phone_hash(), THETA_BITS).alias("sketch"))
    )
    numbered = running_sums(sketches, [], ["category"], no=F.lit(1))
    block, last_block = (
        F.ceil(F.col(name) / block_size) for name in ("no", "no_overall")
    )
    blocks = numbered.groupBy(block.alias("block"), last_block.alias("last_block")).agg(
        F.collect_list(
            F.struct(
                "category", "sketch", F.theta_sketch_estimate("sketch").alias("size")
            )
        ).alias("members")
    )
    left = blocks.selectExpr(
        "block AS low",
        "explode(sequence(block, last_block)) AS high",
        "members AS earlier",
    )
    right = blocks.selectExpr(
        "explode(sequence(1, block)) AS low", "block AS high", "members AS later"
    )
    pairs = (
        left.join(right, ["low", "high"])
        .select(F.inline("earlier").alias("category_a", "a", "size_a"), "later")
        .select("*", F.inline("later").alias("category_b", "b", "size_b"))
        .filter(F.col("category_a") < F.col("category_b"))
        .withColumn(
            "both_phones",
            F.least(
                F.theta_sketch_estimate(F.theta_intersection("a", "b")),
                "size_a",
                "size_b",
            ),
        )
    )
    return pairs.selectExpr(
        "category_a",
        "category_b",
        "size_a + size_b - both_phones AS either_phones",
        "both_phones",
    )


def weighted_sample(records: DataFrame, threshold: int = SAMPLE_THRESHOLD) -> DataFrame:
    """Sample each distinct record with probability min(1, bytes / `threshold`).

    Summing `weighted_flow` gives an unbiased estimate of total bytes. Sampling uses a hash of the record
    key, so it is deterministic across reruns and task retries, and deduplication can run after sampling.
    """
    sample_hash = F.pmod(F.xxhash64("flow_id", "received_at"), F.lit(threshold))
    return (
        records.select(
            "flow_id", "received_at", "phone", flow_bytes().alias("total_flow")
        )
        .filter(sample_hash < F.col("total_flow"))
        .distinct()
        .withColumn("weighted_flow", F.greatest("total_flow", F.lit(threshold)))
    )

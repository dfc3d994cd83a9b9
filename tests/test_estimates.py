"""Tests that approximate results stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cellmeter.analytics import estimates
from cellmeter.queries import estimates as queries
from cellmeter.sources import tables
from tests.support import (
    assert_same_rows,
    flows,
    create_df,
    make_log_line,
    query_with_shared_views,
    collect_rows,
)


def is_within_tolerance(estimate: int, exact: int, scale: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * scale, 2)


def test_active_phones(spark, data_dir, duck):
    phones = defaultdict(list)
    where_clause = (
        "WHERE ip IS NOT NULL AND phone IS NOT NULL AND started_at IS NOT NULL"
    )
    for ip, day, phone in query_with_shared_views(
        duck, f"SELECT ip, started_at::DATE, phone FROM flows {where_clause}"
    ):
        phones[ip, day].append(phone)
    rows = queries.approx_active_phones(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(day_phones)) for key, day_phones in phones.items()],
    )
    for row in rows:
        daily_phones = [
            set(phones[row.ip, row.log_day - timedelta(days_ago)])
            for days_ago in range(7)
        ]
        assert is_within_tolerance(
            row.day_phones, len(daily_phones[0]), len(daily_phones[0])
        )
        assert is_within_tolerance(
            row.week_phones,
            len(set.union(*daily_phones)),
            len(set.union(*daily_phones)),
        )


def test_flow_quantiles(spark, data_dir, duck):
    sizes = dict(
        duck.sql(
            """SELECT coalesce(category, ''), list_sort(list(up_flow + down_flow)) FROM flow_records
               WHERE up_flow + down_flow IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    rows = queries.approx_flow_quantiles(spark, data_dir).collect()
    expected = [
        (category, pct, len(values))
        for category, values in sizes.items()
        for pct in (50, 90, 99)
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for category, pct, count, estimate in rows:
        assert sizes[category][0] <= estimate <= sizes[category][-1]
        assert bisect_left(sizes[category], estimate) <= count * (pct + 0.5) / 100 + 1
        assert bisect_right(sizes[category], estimate) >= count * (pct - 0.5) / 100 - 1


def assert_heavy_hitters(rows, weights: dict[str, int]) -> None:
    total_weight = sum(weights.values())
    reported = {row.phone for row in rows}
    assert len(reported) == len(rows)
    assert reported >= {
        phone for phone, weight in weights.items() if weight * 200 >= total_weight > 0
    }
    for phone, estimate, all_flow in rows:
        assert all_flow == total_weight
        assert weights[phone] * 250 >= total_weight
        assert 0 <= (weights[phone] - estimate) * 1000 <= total_weight


def test_heavy_phones(spark, data_dir, duck):
    weights = dict(
        query_with_shared_views(
            duck,
            "SELECT phone, sum(greatest(total_flow, 0)) FROM log_records GROUP BY 1",
        )
    )
    assert_heavy_hitters(
        queries.approx_heavy_phones(spark, data_dir).collect(), weights
    )


def test_heavy_hitters_distinguish_phones_that_differ_after_nul_byte(spark):
    weights = {"13": 1, "13\0x": 2, "13\0y": 3, "": 4}
    rows = [
        {"collector": "gw", "line": make_log_line(phone, weight, 0)}
        for phone, weight in weights.items()
    ]
    reported = estimates.find_heavy_hitters(
        estimates.build_heavy_hitter_summaries(
            create_df(spark, "log_lines", rows).coalesce(1)
        )
    )
    assert_same_rows(
        reported, [(phone, weight, 10) for phone, weight in weights.items()]
    )


def test_heavy_hitter_summaries_stay_bounded_at_high_cardinality(spark):
    phone = F.when(F.col("id") % 20 == 0, F.col("id") % 180).otherwise(F.col("id"))
    lines = spark.range(0, 1_200_000, numPartitions=2).select(
        (F.col("id") % 7 == 0).cast("string").alias("collector"),
        F.format_string("1\t%d\t%d\t1\t200", phone, F.col("id") % 11).alias("line"),
    )
    weights = defaultdict(int)
    for i in range(1_200_000):
        weights[str(i % 180 if i % 20 == 0 else i)] += i % 11 + 1
    summaries = estimates.build_heavy_hitter_summaries(lines)
    assert all(
        len(row.counters) <= estimates.HEAVY_HITTER_COUNTERS
        for row in summaries.collect()
    )
    rows = estimates.find_heavy_hitters(summaries).collect()
    assert len(rows) == 9
    assert_heavy_hitters(rows, weights)


def test_category_overlap(spark, data_dir, duck):
    query = "SELECT category, list(phone) FROM flow_records WHERE category <> '' AND phone IS NOT NULL GROUP BY 1"
    phones_by_category = {
        category: set(phones) for category, phones in duck.sql(query).fetchall()
    }
    rows = queries.approx_category_overlap(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], list(combinations(sorted(phones_by_category), 2))
    )
    for first, second, approx_union, approx_overlap in rows:
        union = len(phones_by_category[first] | phones_by_category[second])
        assert is_within_tolerance(approx_union, union, union)
        assert is_within_tolerance(
            approx_overlap,
            len(phones_by_category[first] & phones_by_category[second]),
            union,
        )
        assert 0 <= approx_overlap <= approx_union


def test_sketch_error_and_size_stay_bounded_at_high_cardinality(spark):
    records = spark.range(600_000).select(
        F.lit("gateway").alias("ip"),
        (F.col("id") % 400_000).cast("string").alias("phone"),
        (F.col("id") < 300_000).cast("string").alias("category"),
        F.timestamp_seconds(F.floor(F.col("id") / 300_000) * 86_400).alias(
            "started_at"
        ),
    )
    sketches = estimates.build_phone_sketches(records)
    assert all(len(row.sketch) < 20_000 for row in sketches.collect())
    second_day = (
        estimates.estimate_active_phones(sketches).orderBy(F.desc("log_day")).first()
    )
    assert (second_day.day_phones, second_day.week_phones) == pytest.approx(
        (300_000, 400_000), rel=0.05
    )
    (overlap,) = estimates.estimate_category_overlap(records).collect()
    assert overlap[2:] == pytest.approx((400_000, 200_000), abs=20_000)


def test_weighted_sample(spark, data_dir, duck):
    threshold = estimates.SAMPLE_THRESHOLD
    columns = (
        f"flow_id, received_at::TIMESTAMPTZ, phone, bytes, greatest(bytes, {threshold})"
    )
    population = set(
        query_with_shared_views(duck, f"SELECT {columns} FROM flows WHERE bytes > 0")
    )
    sample = collect_rows(queries.traffic_weighted_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    assert (
        population >= set(sample) >= {row for row in population if row[3] >= threshold}
    )
    small_flow_bytes = sum(row[3] for row in population if row[3] < threshold)
    error = sum(row[4] for row in sample) - sum(row[3] for row in population)
    assert abs(error) <= 5 * threshold + 5 * math.sqrt(threshold * small_flow_bytes)
    assert_same_rows(
        estimates.weighted_sample(tables.flow_records(spark, data_dir).repartition(5)),
        sample,
    )


def test_each_category_pair_appears_once_across_blocks(spark):
    records = flows(
        spark,
        *[
            {"phone": str(phone), "category": str(i)}
            for i in range(1, 8)
            for phone in range(i)
        ],
    )
    expected = [
        (str(small), str(large), large, small)
        for large in range(1, 8)
        for small in range(1, large)
    ]
    assert_same_rows(
        estimates.estimate_category_overlap(records, block_size=3), expected
    )

"""Tests for audit and analytics queries, using small synthetic inputs and hand-computed expected results."""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellmeter.analytics import areas
from cellmeter.plans import exports
from cellmeter.plans.ageing import TieredArchive
from cellmeter.queries import catalog
from tests import odd_tables
from tests.odd_tables import BOM
from tests.support import (
    MONDAY,
    assert_same_rows,
    timestamp_at,
    flows,
    create_df,
    make_log_line,
    write_files,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def date_at(day_offset: int) -> date:
    return timestamp_at(days=day_offset).date()


def records(columns: str, *rows: tuple) -> dict:
    row_dicts = [dict(zip(columns.split(), row)) for row in rows]
    return {
        "flow_records": [
            {"flow_id": i, "received_at": MONDAY} | row
            for i, row in enumerate(row_dicts)
        ]
    }


def make_log_table(*lines: str | None) -> dict:
    delivery_metadata = {"collector": "c", "file_path": "f", "received_at": MONDAY}
    return {
        "log_lines": [
            delivery_metadata | {"entry_id": i, "line": line}
            for i, line in enumerate(lines)
        ]
    }


def make_totals_table(lines_by_month: dict[date, list]) -> dict:
    line_ids = count()
    rows = [(month, line) for month, lines in lines_by_month.items() for line in lines]
    return {
        "totals_lines": [
            {
                "report_line_id": next(line_ids),
                "report_month": month,
                "file_path": "f",
                "line": line,
            }
            for month, line in rows
        ]
    }


def make_trajectory(phone: str, *stops: tuple[str, int]) -> list[tuple]:
    return [
        (phone, access_point, timestamp_at(minutes=minute), 1)
        for access_point, minute in stops
    ]


TRAJECTORIES = records(
    "phone access_point started_at up_flow",
    *make_trajectory("a", ("p", 0), ("q", 30), ("r", 61), ("s", 62)),
    *make_trajectory("b", ("q", 0), ("p", 1), ("q", 2)),
)
CASES = {
    "log_quality_by_delivery": (
        make_log_table(
            make_log_line("1", 1, 2),
            "t\t1\t10\t20\t200",
            make_log_line("1", "x", 2),
            "short",
            None,
        ),
        [("c", "f", MONDAY, 5, 2, 1, 2, 1, 33)],
    ),
    "shifted_measure_audit": (
        make_log_table(make_log_line("1", 10, 500, ""), make_log_line("1", 7, 7)),
        [("1", 1, 12, 510, 498)],
    ),
    "deduplicated_totals": (
        make_log_table(
            make_log_line("1", 1, 2),
            BOM + make_log_line("1", 1, 2) + "\t",
            make_log_line("1", 10, 20),
        ),
        [("1", 2, 11, 22, 33, 1, 3)],
    ),
    "totals_file_audit": (
        make_totals_table(
            {JANUARY: ["b\t1\t2\t3", "bad", "a\t1\t1\t9", "b\t0\t5", None]}
        ),
        [(JANUARY, 5, 2, 1, 1, 1, 10)],
    ),
    "delivery_lag_profile": (
        records(
            "ip started_at received_at",
            ("g", timestamp_at(hours=2), timestamp_at(hours=2)),
            ("g", timestamp_at(hours=1), timestamp_at(hours=3)),
            ("g", timestamp_at(hours=9), timestamp_at(hours=4)),
            ("g", timestamp_at(hours=4), timestamp_at(hours=5)),
            ("g", None, timestamp_at(hours=6)),
        ),
        [("g", date_at(0), 5, 1, 1, 1, 7_200_000, 1)],
    ),
    "rolling_usage": (
        records(
            "phone started_at up_flow",
            *[
                ("a", timestamp_at(days=day), up_flow)
                for day, up_flow in [(18, 1), (24, 10), (25, 100)]
            ],
        ),
        [
            ("a", date_at(18), 1, 1, 1, 1),
            ("a", date_at(24), 10, 11, 2, 11),
            ("a", MARCH, 100, 110, 2, 100),
        ],
    ),
    "usage_spikes": (
        records(
            "phone started_at up_flow",
            *[
                ("a", timestamp_at(days=day), up_flow)
                for day, up_flow in enumerate([1, 2, 3, 4, 5, 16, 17])
            ],
        ),
        [("a", date_at(6), 17, 4.0, 2.0)],
    ),
    "phone_sessions": (
        TRAJECTORIES,
        [
            ("a", 1, timestamp_at(), timestamp_at(minutes=30), 2, 2),
            ("a", 2, timestamp_at(minutes=61), timestamp_at(minutes=62), 2, 2),
            ("b", 1, timestamp_at(), timestamp_at(minutes=2), 3, 3),
        ],
    ),
    "phone_profiles": (
        records(
            "phone started_at host category access_point down_flow",
            ("a", timestamp_at(), "X.org/path", "news", "q", 5),
            ("a", timestamp_at(days=1), "x.org", "chat", "q", 5),
            ("a", None, "", "", "p", 90),
            ("", None, None, None, None, None),
        ),
        [("a", 3, 100, 2, 1, "chat", "q"), ("", 1, 0, 0, 0, None, None)],
    ),
    "weekly_retention": (
        records(
            "phone started_at up_flow",
            ("a", timestamp_at(), 1),
            ("b", timestamp_at(days=6), 2),
            ("a", timestamp_at(days=14), 4),
            ("c", timestamp_at(days=7), 8),
        ),
        [
            (date_at(0), 0, 2, 3, 1.0),
            (date_at(0), 2, 1, 4, 0.5),
            (date_at(7), 0, 1, 8, 1.0),
        ],
    ),
    "traffic_cube": (
        records(
            "phone access_point category status up_flow",
            ("a", "m:n:1", "", 200, 1),
            ("a", "m:n:1", "", 404, 2),
        ),
        [
            (
                grouping_id + (status is None),
                "n:1" if grouping_id < 4 else None,
                None,
                status,
                record_count,
                1,
                up_flow,
                0,
                up_flow,
            )
            for grouping_id in (0, 2, 4, 6)
            for status, record_count, up_flow in [
                (200, 1, 1),
                (404, 1, 2),
                (None, 2, 3),
            ]
        ],
    ),
    "access_point_busy_hour": (
        records(
            "access_point phone started_at up_flow",
            ("p", "a", timestamp_at(hours=1), 2),
            ("p", None, timestamp_at(hours=1.5), 3),
            ("p", "b", timestamp_at(hours=2), 5),
        ),
        [("p", timestamp_at(hours=1), 5, 1, 2, 10)],
    ),
    # February 2024 has 8,352 five-minute slots, so the p95 rank is 7,935: the 418th highest.
    "gateway_p95_load": (
        records(
            "ip started_at up_flow",
            *[("g", timestamp_at(minutes=5 * i), i) for i in range(1, 501)],
        ),
        [("g", FEBRUARY, 8352, 500, 83, 500)],
    ),
    "access_point_handovers": (
        TRAJECTORIES,
        [("p", "q", 2, 2), ("q", "p", 1, 1), ("r", "s", 1, 1)],
    ),
    "roaming_zones": (
        TRAJECTORIES,
        [("p", "p", 2, 5), ("q", "p", 2, 5), ("r", "r", 1, 1), ("s", "s", 1, 1)],
    ),
    "peak_concurrent_phones": (
        records(
            "ip phone started_at",
            *[
                ("g", phone, timestamp_at(minutes=minute))
                for phone, minute in zip("abbc", (-2, 1, 2, 3))
            ],
        ),
        [
            ("g", date_at(-1), 1, timestamp_at(minutes=-2)),
            ("g", date_at(0), 2, timestamp_at(minutes=1)),
        ],
    ),
    "prefix_rollup": (
        make_log_table(
            make_log_line("1301", 1, 0),
            make_log_line("1391", 2, 0),
            make_log_line("x", 4, 0),
        ),
        [
            ("prefix", 0, "130", 1, 1, 0, 1),
            ("prefix", 0, "139", 1, 2, 0, 2),
            ("prefix", -1, "x", 1, 4, 0, 4),
            ("bucket", 0, None, 2, 3, 0, 3),
            ("bucket", -1, None, 1, 4, 0, 4),
            ("all", None, None, 3, 7, 0, 7),
        ],
    ),
    "top_phones_per_bucket": (
        make_log_table(
            *[make_log_line(f"150{i}", 5, 0) for i in range(11)],
            make_log_line("151", 4, 0),
            make_log_line("x", 9, 0),
        ),
        [(1, 1, f"150{i}", 5, 0, 5) for i in range(11)],
    ),
    "normalized_phone_totals": (
        make_log_table(
            *[
                make_log_line(phone, 1, 2)
                for phone in ("130", "+86 1-30", '"0086１３０"', "+86")
            ]
        ),
        [("130", 3, 3, 6, 9), ("+86", 1, 1, 2, 3)],
    ),
    "usage_percentiles": (
        make_log_table(*[make_log_line(f"180{i}", i, 0) for i in range(1, 12)]),
        [(2, 11, 6, 10, 11, 11)],
    ),
    "usage_concentration": (
        make_log_table(
            make_log_line("b", 6, 0),
            make_log_line("a", 6, 0),
            make_log_line("c", -2, 0),
        ),
        [("a", 6, 1, 6, 0.6, 34), ("b", 6, 2, 12, 1.2, 67), ("c", -2, 3, 10, 1.0, 100)],
    ),
    "report_rank_changes": (
        make_totals_table(
            {
                JANUARY: ["a\t9\t0", "b\t5\t0", "c\t1\t0"],
                MARCH: ["b\t4\t0", "b\t4\t0", "a\t2\t0", "d\t2\t0"],
            }
        ),
        [
            (MARCH, "a", 2, 2, 9, 1, "down"),
            (MARCH, "b", 8, 1, 5, 2, "up"),
            (MARCH, "c", None, None, 1, 3, "gone"),
            (MARCH, "d", 2, 2, None, None, "new"),
        ],
    ),
    "top_sites_per_category": (
        records(
            "category host phone up_flow",
            ("c", "B/x", "a", 1),
            ("c", "b", None, 1),
            ("c", "a", "", 2),
            ("", "z", "a", 9),
        ),
        [("c", 1, "a", 2, 1, 1), ("c", 2, "b", 2, 2, 1)],
    ),
    "frequent_site_sets": (
        records(
            "phone started_at host",
            *[
                ("a", timestamp_at(days=day), host)
                for host, num_days in {"x": 20, "Y/p": 10, "z": 9}.items()
                for day in range(num_days)
            ],
            *[("", timestamp_at(days=day), f"rare{day}") for day in range(20)],
        ),
        [("x", 1, 20, 0.5, 1.0), ("y", 1, 10, 0.25, 1.0), ("x/y", 2, 10, 0.25, 2.0)],
    ),
    "site_error_rates": (
        records(
            "host status phone",
            ("s", 503, "a"),
            ("S", 404, "a"),
            ("s", 399, "b"),
            ("s", 200, "b"),
            ("s", None, "c"),
            ("t", 200, "a"),
        ),
        [("s", 4, 2, 0.5, 1, 404), ("t", 1, 0, 0.0, 0, None)],
    ),
    "fill_missing_categories": (
        records(
            "host category up_flow",
            ("s", "news", 1),
            ("s", "chat", 2),
            ("S/x", "", 4),
            ("", "chat", 8),
            ("", None, 16),
        ),
        [
            ("news", "logged", 1, 1),
            ("chat", "logged", 2, 10),
            ("chat", "filled", 1, 4),
            ("", "unknown", 1, 16),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    input_tables, expected = CASES[name]
    assert_same_rows(
        catalog()[name](spark, odd_tables.write(tmp_path, input_tables)), expected
    )


def test_rollup_includes_grand_total_when_all_lines_are_rejected(spark, tmp_path):
    rollup_df = catalog()["prefix_rollup"](
        spark, odd_tables.write(tmp_path, make_log_table("short"))
    )
    assert_same_rows(rollup_df, [("all", None, None, 0, 0, 0, 0)])


def test_phone_totals_are_partitioned_by_area(spark, tmp_path):
    area_assignments = [
        ("130", JANUARY, "North/East"),
        ("1305", JANUARY, "North East"),
        ("130", MARCH, None),
    ]
    number_blocks = [
        {
            "block_id": i,
            "prefix": prefix,
            "valid_from": valid_from,
            "carrier": "c",
            "area": area,
        }
        for i, (prefix, valid_from, area) in enumerate(area_assignments)
    ]
    events = [
        ("1301", timestamp_at()),
        ("1305", timestamp_at(days=30)),
        ("1302", timestamp_at(days=30)),
        ("999", timestamp_at()),
    ]
    flows_df = flows(
        spark,
        *[{"phone": phone, "started_at": started_at} for phone, started_at in events],
    )
    areas.write_partitioned_by_area(
        areas.phone_totals_by_area(
            flows_df, create_df(spark, "number_blocks", number_blocks)
        ),
        f"{tmp_path}/out",
    )
    partitions = [
        pq.read_table(partition_dir).to_pylist()
        for partition_dir in tmp_path.glob("out/area_name=*")
    ]
    actual = sorted(
        sorted((row["area"], row["phone"]) for row in partition)
        for partition in partitions
    )
    assert actual == [
        [("(none)", "1302"), ("(none)", "999")],
        [("North East", "1305")],
        [("North/East", "1301")],
    ]


def test_export_pseudonymises_phones_and_suppresses_rare_sites_and_access_points(
    spark, tmp_path
):
    rows = [
        {"phone": phone, "host": "S/x", "access_point": "p"}
        for phone in ("a", "b", "c", "", "a", None)
    ]
    rows += [
        {
            "phone": "d",
            "host": "s",
            "access_point": "",
            "started_at": timestamp_at(minutes=90),
        },
        {"phone": "d", "host": "t"},
    ]
    exported_rows, other_key_rows = (
        sorted(
            exports.write_pseudonymised(
                flows(spark, *rows), f"{tmp_path}/{key}", key.encode()
            ).collect()
        )
        for key in "kl"
    )
    assert [(row.site, row.access_point) for row in exported_rows] == [
        ("s", None)
    ] * 7 + [(None, None)]
    pseudonyms = [row.pseudonym for row in exported_rows]
    assert (
        list(map(pseudonyms.index, pseudonyms)) == [0, 1, 2, 3, 0, 5, 6, 6]
        and pseudonyms[5] is None
    )
    assert set(pseudonyms) & {row.pseudonym for row in other_key_rows} == {None}
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/k").select("hour_start").distinct(),
        [(timestamp_at(hours=1),), (None,)],
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/k/{exports.SUPPRESSED}"), [(1, 1)])


@pytest.mark.parametrize(
    "name", ["pseudonymized_export", "frequent_site_sets", "age_log_archive"]
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert catalog()[name](spark, odd_tables.write(tmp_path, {})).collect() == []


def test_archive_age_is_relative_to_latest_file_even_if_skipped(spark, tmp_path):
    file_specs = [
        ("a", "x", age_days, 10**i) for i, age_days in enumerate((6, 7, 27, 28))
    ] + [("a/_tmp", "x", 3, 5), ("a", "_x", 0, 5)]
    log_files = [
        {
            "file_id": i,
            "folder": folder,
            "file_name": file_name,
            "modified_at": timestamp_at(days=-age_days),
            "file_bytes": make_log_line("p", up_flow, 0).encode(),
        }
        for i, (folder, file_name, age_days, up_flow) in enumerate(file_specs)
    ]
    tier_totals_df = catalog()["age_log_archive"](
        spark, odd_tables.write(tmp_path, {"log_files": log_files})
    )
    assert_same_rows(
        tier_totals_df,
        [
            ("fast", "p", 1, 0, 1),
            ("dense", "p", 110, 0, 110),
            ("totals", "p", 1000, 0, 1000),
        ],
    )


def test_reapplying_batch_only_updates_archive_tiers(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a": make_log_line("p", 1, 2)})
    archive = TieredArchive(spark, f"{tmp_path}/out")
    for today, expected_tier in [
        (0, "fast"),
        (0, "fast"),
        (7, "dense"),
        (28, "totals"),
    ]:
        archive.apply(source, F.lit(0), today)
        assert_same_rows(archive.totals(), [(expected_tier, "p", 1, 2, 3)])
    assert {path.suffix for path in tmp_path.glob("out/data/*/part=0/part-*")} == {
        ".lz4",
        ".bz2",
    }

"""Tests for incremental tables with interrupted, replayed and out-of-order batches."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.errors import ReconciliationError
from cellmeter.plans.incremental import (
    CurrentFlows,
    DailyReports,
    DeliveryTotals,
    LifetimeTotals,
)
from cellmeter.plans.ingest import LINES, LoadCounts, TypedLog
from cellmeter.session import settings
from cellmeter.sources import tables
from cellmeter.sources.replay import split_daily_batches
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    flows,
    create_df,
    make_log_line,
    rewritten_parts,
    read_output_lines,
)


def apply_out_of_order_with_retries(apply_batch, batches) -> None:
    """Apply the batches in reverse order, interrupting one just before its commit and replaying another."""
    indexed_batches = list(enumerate(batches))[::-1]
    apply_batch(*indexed_batches[0])
    with patch(
        "cellmeter.storage.rename", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        apply_batch(*indexed_batches[1])
    for batch_id, batch in indexed_batches:
        apply_batch(batch_id, batch)


@pytest.mark.parametrize(
    ("sizes", "cut"),
    [
        ([1] * 9, [3, 3, 3]),
        ([50, 1, 1, 1, 1], [50, 2, 2]),
        ([1, 1, 50], [2, 50]),
        ([4], [4]),
    ],
)
def test_batches_are_balanced_without_splitting_days(spark, sizes, cut):
    df = flows(
        spark,
        *[
            {"received_at": timestamp_at(days=day)}
            for day, size in enumerate(sizes)
            for _ in range(size)
        ]
    )
    assert [batch.count() for batch in split_daily_batches(df)] == cut


def test_lifetime_totals(spark, awkward_dir, tmp_path):
    lifetime = LifetimeTotals(spark, str(tmp_path))
    log_lines = tables.log_lines(spark, awkward_dir)
    for _ in range(2):
        lifetime.open(tables.totals_lines(spark, awkward_dir))
    apply_out_of_order_with_retries(
        lambda _, batch: lifetime.merge_days(batch), split_daily_batches(log_lines, 2)
    )
    assert lifetime.merge_days(log_lines) == []
    assert_matches_sql(lifetime.totals(), "upsert_running_totals", awkward_dir)
    assert {row.reason for row in lifetime.quarantine().collect()} == {
        "short",
        "bad_up",
        "bad_down",
    }


def test_merge_accepts_new_delivery_for_existing_day_and_rejects_changed_delivery(
    spark, tmp_path
):
    def make_batch(*paths):
        return create_df(
            spark,
            "log_lines",
            [
                {
                    "file_path": path,
                    "received_at": timestamp_at(),
                    "line": make_log_line("a", 1, 2),
                }
                for path in paths
            ],
        )

    lifetime = LifetimeTotals(spark, str(tmp_path))
    assert [
        lifetime.merge_days(make_batch(*paths)) for paths in ("x", "y", "xyz", "z")
    ] == [["2024-02-05"]] * 3 + [[]]
    with pytest.raises(ReconciliationError, match="x has been applied"):
        lifetime.merge_days(make_batch("x", "x", "new"))
    assert_same_rows(lifetime.totals().select("phone", "total_flow"), [("a", 9)])


def test_upserting_one_flow_rewrites_only_its_day_and_bucket(spark, tmp_path):
    current = CurrentFlows(spark, str(tmp_path))
    current.apply(
        flows(spark, *[{"received_at": timestamp_at(days=i % 3)} for i in range(90)])
    )
    with rewritten_parts(current.store, current.FLOWS) as partitions:
        current.apply(
            flows(
                spark,
                {"flow_id": 0, "received_at": timestamp_at(hours=1), "up_flow": 5},
            )
        )
    assert (
        len(partitions) == 1
        and current.store.read(current.FLOWS, partitions).count() < 15
    )
    assert tuple(current.flows().selectExpr("count(*)", "sum(up_flow)").first()) == (
        90,
        5,
    )


def test_upsert_shuffles_full_records_once_with_auto_broadcast_disabled(
    spark, many_tasks, tmp_path, capsys
):
    def make_batch(*rows):
        return flows(
            spark,
            *[
                {
                    "flow_id": flow_id,
                    "received_at": timestamp_at(days=day),
                    "host": host,
                }
                for flow_id, day, host in rows
            ]
        )

    def explain_and_write(df, *args, **kwargs):
        df.explain("formatted")
        original_write(df, *args, **kwargs)

    current = CurrentFlows(spark, str(tmp_path))
    original_write = storage.write_parquet
    current.apply(
        make_batch(
            (1, 0, "old"), (2, 2, "kept"), (3, 0, "untouched"), (4, 1, "repeated")
        )
    )
    updates = make_batch(
        (1, 3, None),
        (1, 1, "between"),
        (2, 0, "stale"),
        (4, 1, "repeated"),
        (5, 3, "new"),
        (5, 3, "new"),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch.object(storage, "write_parquet", explain_and_write):
            current.apply(updates)
    assert (
        len(re.findall(r"\) Exchange\nInput .*\bhost#", capsys.readouterr().out)) == 1
    )
    expected = [
        (1, None, 3, 0),
        (2, "kept", 2, 0),
        (3, "untouched", 0, 0),
        (4, "repeated", 1, 1),
        (5, "new", 3, 3),
    ]
    assert_same_rows(
        current.flows().select("flow_id", "host", "received_at", "first_received_at"),
        [
            (flow_id, host, timestamp_at(days=latest), timestamp_at(days=first))
            for flow_id, host, latest, first in expected
        ],
    )


def test_delivery_totals(spark, awkward_dir, tmp_path):
    deliveries = DeliveryTotals(spark, str(tmp_path))
    log_lines = tables.log_lines(spark, awkward_dir)
    apply_out_of_order_with_retries(
        lambda _, batch: deliveries.apply(batch), split_daily_batches(log_lines, 2)
    )
    assert_matches_sql(deliveries.totals(), "replace_redelivered_files", awkward_dir)
    assert_same_rows(
        deliveries.in_force(), log_lines.groupBy("file_path").agg(F.max("received_at"))
    )


def test_current_flows(spark, awkward_dir, tmp_path):
    current = CurrentFlows(spark, str(tmp_path))
    apply_out_of_order_with_retries(
        lambda _, batch: current.apply(batch),
        split_daily_batches(tables.flow_records(spark, awkward_dir)),
    )
    assert set(current.flows().columns) > set(tables.FLOW_COLUMNS)
    assert_matches_sql(current.flows(), "upsert_latest_records", awkward_dir)


def test_daily_reports(spark, many_tasks, awkward_dir, tmp_path):
    daily = DailyReports(spark, str(tmp_path))
    batches = split_daily_batches(tables.flow_records(spark, awkward_dir), 2)
    apply_out_of_order_with_retries(
        lambda batch_id, batch: daily.apply(str(batch_id), batch), batches
    )
    assert_matches_sql(daily.lines(), "daily_reports_backfill", awkward_dir)


def test_late_record_backfills_only_its_own_day(spark, tmp_path):
    daily = DailyReports(spark, str(tmp_path))
    daily.apply(
        "first",
        flows(
            spark,
            *[
                {"phone": "a", "started_at": timestamp_at(days=day), "up_flow": 1}
                for day in (0, 1)
            ]
        ),
    )
    before = daily.folders()
    late = flows(
        spark,
        {"phone": "b", "started_at": timestamp_at(), "down_flow": 5},
        {"phone": "b"},
        {"started_at": timestamp_at(days=1)},
    )

    assert daily.apply("late", late) == ["2024-02-05"]
    assert read_output_lines(daily.folders()["2024-02-05"]) == [
        "b\t0\t5\t5",
        "a\t1\t0\t1",
    ]
    assert daily.folders()["2024-02-06"] == before["2024-02-06"]
    assert_same_rows(
        daily.quarantine().select("flow_id", "reason"),
        [(1, "no_start_time"), (2, "no_phone")],
    )


def test_typed_log_ingests_each_line_exactly_once(spark, tmp_path):
    lines = [
        make_log_line("130", 1, 2),
        make_log_line("130", "x", 2),
        "short",
        None,
        "undated\t131\t3\t4\t200",
    ]
    rows = [{"entry_id": entry_id, "line": line} for entry_id, line in enumerate(lines)]
    typed_log = TypedLog(spark, str(tmp_path))

    assert typed_log.load(create_df(spark, "log_lines", rows[:3])) == LoadCounts(
        accepted=1, rejected=1, skipped=1, known=0
    )
    assert typed_log.load(create_df(spark, "log_lines", rows)) == LoadCounts(
        accepted=1, rejected=0, skipped=2, known=2
    )
    assert typed_log.load(create_df(spark, "log_lines", rows)) == LoadCounts(
        accepted=0, rejected=0, skipped=2, known=3
    )
    assert_same_rows(
        typed_log.records().select("entry_id", "phone"), [(0, "130"), (4, "131")]
    )
    assert_same_rows(typed_log.quarantine(), [(1, "bad_up", lines[1])])
    assert set(typed_log.store.folders(LINES)) == {
        "2024-02-05",
        "none",
        "quarantine",
        "skipped",
    }
    assert_same_rows(typed_log.records(["2024-02-05"]).select("entry_id"), [(0,)])

"""Tests for streaming job failure recovery and intermediate results between micro-batches."""

from itertools import count
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from cellmeter import storage
from cellmeter.sources import tables
from cellmeter.sources.replay import replay
from cellmeter.streaming.flows import FirstArrivals, RetryMatches
from cellmeter.streaming.logs import PhoneTotals, PrefixRouter
from cellmeter.streaming.network import AccessPointVisits, GatewayLoad, GatewayOutages
from cellmeter.streaming.usage import CapAlerts, DailyLeaders, HourlyTotals
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    flows,
    create_df,
    make_log_line,
    rewritten_parts,
)

JOBS = {
    "stream_phone_totals": PhoneTotals,
    "stream_hourly_totals": HourlyTotals,
    "stream_gateway_load": GatewayLoad,
    "stream_dedup_records": FirstArrivals,
    "stream_daily_leaders": DailyLeaders,
    "stream_cap_alerts": CapAlerts,
    "stream_access_point_visits": AccessPointVisits,
    "stream_retry_matches": RetryMatches,
    "stream_gateway_outages": GatewayOutages,
}


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that writes one input batch, runs a job to completion and returns its result."""
    batch_counter = count()

    def run_batch(job, batch_df):
        batch_df.write.parquet(f"{tmp_path}/inbox/{next(batch_counter)}")
        job.start(
            spark.readStream.schema(batch_df.schema).parquet(f"{tmp_path}/inbox/*")
        ).awaitTermination()
        return job.result()

    return run_batch


@pytest.mark.parametrize("name", JOBS)
def test_output_is_exactly_once_despite_failures_before_and_after_publish(
    spark, awkward_dir, root, name
):
    original_rename = storage.rename
    batch_counter = count()

    def publish_then_fail(*args):
        original_rename(*args)
        raise OSError("stopped")

    def start_with_injected_failures(stream_df):
        if next(batch_counter) == 1:
            for failure in (OSError("stopped"), publish_then_fail):
                with patch.object(storage, "rename", side_effect=failure):
                    with pytest.raises(StreamingQueryException, match="stopped"):
                        JOBS[name](spark, root).start(stream_df).awaitTermination()
        return JOBS[name](spark, root).start(stream_df)

    as_text = JOBS[name] is PhoneTotals
    source_df = (tables.log_lines if as_text else tables.flow_records)(
        spark, awkward_dir
    )
    replay(source_df, start_with_injected_failures, batches=4, as_text=as_text)
    job = JOBS[name](spark, root)
    job.close()
    assert next(batch_counter) >= 3
    assert_matches_sql(job.result(), name, awkward_dir)


@pytest.mark.parametrize(
    "published_no", [-1, 2], ids=["tables behind", "checkpoint behind"]
)
def test_job_fails_when_tables_and_checkpoint_are_out_of_sync(
    spark, root, feed, published_no
):
    job = FirstArrivals(spark, root)
    feed(job, flows(spark, {"flow_id": 1}))
    with job.store.change() as transaction:
        transaction.progress["batch_no"] = published_no
    with pytest.raises(StreamingQueryException, match="offers batch 1"):
        feed(job, flows(spark, {"flow_id": 2}))


def test_router_is_idempotent_when_checkpoint_commit_is_lost(
    spark, tmp_path, root, feed
):
    lines = [
        make_log_line("130", 1, 2),
        make_log_line("x", 1, 2),
        make_log_line("150", "", 2),
        "short",
        make_log_line("189", 3, 4),
    ]
    rows = [{"entry_id": i, "line": line} for i, line in enumerate(lines)]
    router = PrefixRouter(spark, root)
    feed(router, create_df(spark, "log_lines", rows[:4]))
    for commit_file in tmp_path.glob("job/checkpoint/commits/*"):
        commit_file.unlink()
    routed_df = feed(router, create_df(spark, "log_lines", rows[4:]))
    assert_same_rows(routed_df, [(0, 0, "130", 1, 2, 3), (4, 2, "189", 3, 4, 7)])
    assert_same_rows(
        router.quarantine(), [(1, "bad_prefix", lines[1]), (2, "bad_up", lines[2])]
    )


def test_hourly_window_closes_by_ingestion_time_and_is_never_updated(spark, root, feed):
    def make_record(started_hour, received_hour):
        return {
            "phone": "a",
            "started_at": timestamp_at(hours=started_hour),
            "received_at": timestamp_at(hours=received_hour),
            "up_flow": 1,
        }

    job = HourlyTotals(spark, root)
    assert feed(job, flows(spark, make_record(0, 0), make_record(50, 1))).isEmpty()
    expected_first_hour = [(timestamp_at(), "a", 2, 2, 0, 2)]
    assert_same_rows(
        feed(job, flows(spark, make_record(0.5, 2.9), make_record(0.5, 3))),
        expected_first_hour,
    )
    assert_same_rows(
        feed(job, flows(spark, make_record(0, 1), {"phone": "a"}, {})),
        expected_first_hour,
    )
    job.close()
    assert_same_rows(
        job.result(), [*expected_first_hour, (timestamp_at(hours=50), "a", 1, 1, 0, 1)]
    )
    reasons = sorted(row.reason for row in job.set_aside().collect())
    assert reasons == ["hour_closed", "late", "no_phone", "no_start_time"]


def test_negative_correction_restores_phone_to_daily_top_phones(spark, root, feed):
    job = DailyLeaders(spark, root)
    top_phones_df = feed(
        job,
        flows(
            spark,
            *[
                {"phone": str(i), "started_at": timestamp_at(), "up_flow": i}
                for i in range(1, 12)
            ],
        ),
    )
    assert "1" not in {row.phone for row in top_phones_df.collect()}
    top_phones_df = feed(
        job, flows(spark, {"phone": "11", "started_at": timestamp_at(), "up_flow": -11})
    )
    assert_same_rows(
        top_phones_df.select("day_rank", "phone"),
        [(11 - i, str(i)) for i in range(1, 11)],
    )


def test_cap_alerts_are_not_retracted_or_duplicated(spark, root, feed):
    def make_batch(*daily_usage):
        return flows(
            spark,
            *[
                {
                    "phone": "a",
                    "received_at": timestamp_at(days=day),
                    "up_flow": up_flow,
                }
                for day, up_flow in daily_usage
            ],
        )

    job = CapAlerts(spark, root, cap=100)
    assert feed(job, make_batch((0, 500), (0, -430))).isEmpty()
    feed(job, make_batch((1, 10), (2, -80)))
    feed(job, make_batch((3, 90), (4, 15), (30, 99)))
    job.close()
    alerts_df = job.result().select("cap_percent", "reached_at", "used_flow")
    assert_same_rows(
        alerts_df,
        [
            (80, timestamp_at(days=1), 80),
            (100, timestamp_at(days=4), 105),
            (80, timestamp_at(days=30), 99),
        ],
    )


def test_rows_with_same_timestamp_are_aggregated_across_batches(spark, root, feed):
    job = CapAlerts(spark, root, cap=100)
    for second, up_flow in [(0, 90), (0, -50), (1, 45)]:
        assert feed(
            job,
            flows(
                spark,
                {
                    "phone": "a",
                    "received_at": timestamp_at(seconds=second),
                    "up_flow": up_flow,
                },
            ),
        ).isEmpty()
    for _ in range(2):
        job.close()
    assert_same_rows(
        job.result().select("cap_percent", "reached_at", "used_flow"),
        [(80, timestamp_at(seconds=1), 85)],
    )


@pytest.mark.parametrize(
    ("job_type", "table"),
    [
        (AccessPointVisits, AccessPointVisits.VISITS),
        (RetryMatches, RetryMatches.FAILURES),
    ],
)
def test_single_row_batch_rewrites_only_its_day_and_bucket_partition(
    spark, root, feed, job_type, table
):
    def make_failed_request(flow_id):
        return {
            "flow_id": flow_id,
            "phone": str(flow_id),
            "access_point": "p",
            "host": "s",
            "status": 500,
            "started_at": timestamp_at(days=flow_id % 3, hours=12),
        }

    job = job_type(spark, root)
    feed(job, flows(spark, *map(make_failed_request, range(90))))
    with rewritten_parts(job.store, table) as partitions:
        assert feed(job, flows(spark, make_failed_request(90))).count() == 91
    assert len(partitions) == 1 and job.store.read(table, partitions).count() < 15


def test_gateway_load_does_not_use_state_store(spark, tmp_path, root, feed):
    job = GatewayLoad(spark, root)
    for _ in range(2):
        windows_df = feed(job, flows(spark, {"ip": "g", "started_at": timestamp_at()}))
    assert_same_rows(
        windows_df.select("window_start", "record_count"),
        [(timestamp_at(minutes=-15 * i), 2) for i in range(4)],
    )
    assert not list(tmp_path.glob("job/checkpoint/state"))


def test_late_record_merges_visits_across_partition_boundary(spark, root, feed):
    def make_batch(*minutes):
        start_times = [timestamp_at(days=3, minutes=minute) for minute in minutes]
        return flows(
            spark,
            *[
                {"phone": "a", "access_point": "p", "started_at": started_at}
                for started_at in start_times
            ],
        )

    job = AccessPointVisits(spark, root)
    assert (
        feed(job, make_batch(-15, 5)).count() == len(job.store.folders(job.VISITS)) == 2
    )
    assert_same_rows(
        feed(job, make_batch(-5)),
        [
            (
                "a",
                "p",
                timestamp_at(days=3, minutes=-15),
                timestamp_at(days=3, minutes=5),
                3,
                0,
            )
        ],
    )


def test_late_arriving_earlier_success_updates_retry_match(spark, root, feed):
    def make_request(flow_id, seconds, status):
        started_at = timestamp_at(days=3, seconds=seconds)
        return flows(
            spark,
            {
                "flow_id": flow_id,
                "phone": "a",
                "host": "s",
                "started_at": started_at,
                "status": status,
            },
        )

    job = RetryMatches(spark, root)
    feed(job, make_request(1, 50, 200))
    assert_same_rows(feed(job, make_request(2, -10, 503)), [(2, "a", "s", 1, 60_000)])
    assert_same_rows(feed(job, make_request(3, 5, 200)), [(2, "a", "s", 3, 15_000)])


def test_late_records_split_and_end_outages(spark, root, feed):
    def make_batch(**hours_by_ip):
        return flows(
            spark,
            *[
                {"ip": ip, "started_at": timestamp_at(hours=hour)}
                for ip in hours_by_ip
                for hour in hours_by_ip[ip]
            ],
        )

    job = GatewayOutages(spark, root)
    assert_same_rows(
        feed(job, make_batch(a=[0, 20], b=[0])),
        [("a", timestamp_at(), timestamp_at(hours=20)), ("b", timestamp_at(), None)],
    )
    expected_outages = [
        ("a", timestamp_at(), timestamp_at(hours=7)),
        ("a", timestamp_at(hours=7), timestamp_at(hours=20)),
    ]
    assert_same_rows(feed(job, make_batch(a=[7], b=[6, 12, 14])), expected_outages)

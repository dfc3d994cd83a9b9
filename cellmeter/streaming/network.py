"""Streaming jobs that monitor gateways and access points from flow records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.flows import flow_bytes, is_error, all_not_null
from cellmeter.functions.measures import totals
from cellmeter.functions.times import DAY, HOUR, MINUTE, shifted, time_slot
from cellmeter.operators.timeline import aggregate_activity_spans, merge_spans
from cellmeter.operators.totals import with_total
from cellmeter.operators.versions import split_by_batch_keys
from cellmeter.sinks.store import Change, Table, partition_by_week, key_bucket
from cellmeter.streaming.job import StreamJob

_VISIT_KEYS = ["phone", "access_point"]


def _sum_by_gateway_window(rows: DataFrame) -> DataFrame:
    return rows.groupBy("ip", "window_start").agg(
        *totals("record_count", "error_count", "up_flow", "down_flow")
    )


class GatewayLoad(StreamJob):
    """Track each gateway's traffic and errors in one-hour windows that slide every 15 minutes.

    Each batch is aggregated separately and merged into the stored windows, so all late rows are counted
    and the executors hold no state.
    """

    READS = ("received_at", "started_at", "ip", "status", "up_flow", "down_flow")
    WINDOWS = Table(
        "windows",
        "ip string, window_start timestamp, record_count bigint, error_count bigint, up_flow bigint, "
        "down_flow bigint",
        partition_by_week("window_start"),
        combine=_sum_by_gateway_window,
    )

    def update(self, batch: DataFrame, change: Change) -> None:
        counts = [
            F.count("*").alias("record_count"),
            F.count_if(is_error()).alias("error_count"),
        ]
        windows = (
            batch.filter(all_not_null("ip", "started_at"))
            .groupBy("ip", F.window("started_at", "1 hour", "15 minutes"))
            .agg(*counts, *totals("up_flow", "down_flow"))
            .withColumn("window_start", F.col("window.start"))
        )
        change.merge(self.WINDOWS, change.hold(windows))

    def result(self) -> DataFrame:
        return with_total(self.store.read(self.WINDOWS))


class GatewayOutages(StreamJob):
    """Detect outages: gaps of more than six hours in which a gateway logged no records.

    The state is each gateway's activity spans, one more than its number of outages. Late rows extend,
    add or merge spans, which shortens, splits or removes the gaps between them.
    """

    READS = ("received_at", "started_at", "ip")
    SILENCE = 6 * HOUR
    # A larger difference between `started_at` and `received_at` indicates a faulty clock.
    MAX_CLOCK_ERROR = 30 * DAY
    ACTIVITY = Table("activity", "ip string, first_at timestamp, last_at timestamp")
    OUTAGES = Table(
        "outages", "ip string, silent_from timestamp, silent_until timestamp"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        earliest, latest = (
            shifted("received_at", sign * self.MAX_CLOCK_ERROR) for sign in (-1, 1)
        )
        return stream.filter(
            all_not_null("ip") & F.col("started_at").between(earliest, latest)
        ).select("ip", "started_at")

    def update(self, batch: DataFrame, change: Change) -> None:
        spans = self.store.read(self.ACTIVITY).unionByName(
            aggregate_activity_spans(batch, ["ip"], self.SILENCE)
        )
        activity = change.replace(
            self.ACTIVITY, merge_spans(spans, ["ip"], self.SILENCE)
        )
        resumed_at = F.lead("first_at").over(
            Window.partitionBy("ip").orderBy("first_at")
        )
        gaps = activity.select(
            "ip",
            F.col("last_at").alias("silent_from"),
            resumed_at.alias("silent_until"),
        )
        max_event_time = activity.agg(F.max("last_at")).scalar()
        change.replace(
            self.OUTAGES,
            gaps.filter(shifted("silent_from", self.SILENCE) < max_event_time),
        )

    def result(self) -> DataFrame:
        """Return the outages; `silent_until` is null for an ongoing outage."""
        return self.store.read(self.OUTAGES)


class AccessPointVisits(StreamJob):
    """Sessionize records into visits per phone and access point, with a maximum gap of ten minutes.

    A late row can merge two visits of any age. Visits are partitioned by first day, last day and
    key bucket, so the partition labels alone determine which of them a batch can affect.
    """

    READS = (
        "received_at",
        "started_at",
        "phone",
        "access_point",
        "up_flow",
        "down_flow",
    )
    PAUSE = 10 * MINUTE
    VISITS = Table(
        "visits",
        "phone string, access_point string, first_at timestamp, last_at timestamp, record_count bigint, "
        "total_flow bigint",
        lambda: F.concat_ws(
            "_",
            time_slot("first_at", DAY),
            time_slot("last_at", DAY),
            key_bucket(*_VISIT_KEYS),
        ),
        regroup=True,
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_rows = stream.filter(
            all_not_null("phone", "started_at") & (F.col("access_point") != "")
        )
        return valid_rows.select(
            "phone", "access_point", "started_at", flow_bytes().alias("total_flow")
        )

    def _parts_in_reach(self, spans: DataFrame) -> list[str]:
        days = F.array(
            time_slot(shifted("first_at", -self.PAUSE), DAY),
            time_slot(shifted("last_at", self.PAUSE), DAY),
        )
        day_buckets = set(
            map(
                tuple,
                spans.select(F.explode(days), key_bucket(*_VISIT_KEYS))
                .distinct()
                .collect(),
            )
        )
        partition_values = {
            label: map(int, label.split("_"))
            for label in self.store.folders(self.VISITS)
        }
        return [
            label
            for label, (first_day, last_day, bucket) in partition_values.items()
            if any(
                (day, bucket) in day_buckets for day in range(first_day, last_day + 1)
            )
        ]

    def update(self, batch: DataFrame, change: Change) -> None:
        aggregates = [F.count("*").alias("record_count"), *totals("total_flow")]
        spans = change.hold(
            aggregate_activity_spans(batch, _VISIT_KEYS, self.PAUSE, *aggregates)
        )
        partitions = self._parts_in_reach(spans)
        affected, unaffected = split_by_batch_keys(
            self.store.read(self.VISITS, partitions),
            spans.select(*_VISIT_KEYS).distinct(),
        )
        merged = merge_spans(
            affected.unionByName(spans),
            _VISIT_KEYS,
            self.PAUSE,
            ["record_count", "total_flow"],
        )
        change.replace(
            self.VISITS, unaffected.unionByName(merged.drop("span_no")), partitions
        )

    def result(self) -> DataFrame:
        return self.store.read(self.VISITS)

"""Streaming jobs that track per-phone usage from flow records. Times are UTC."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions.flows import flow_bytes, all_not_null
from cellmeter.functions.measures import sum_or_zero, totals
from cellmeter.functions.times import (
    HOUR,
    WEEK,
    is_in_dates,
    time_slot,
    utc_day,
    utc_hour,
)
from cellmeter.operators.ranking import sliced_running_sums, top_rows
from cellmeter.operators.totals import total_desc_order, with_total
from cellmeter.sinks.store import Change, Table, partition_by_value
from cellmeter.sources.tables import FLOW_COLUMNS, FLOW_RECORDS_SCHEMA
from cellmeter.streaming.job import StreamJob

_OPEN_PARTITION = "open"


def _hourly_partition() -> Column:
    return F.when(
        F.col("is_closed"), time_slot("hour_start", WEEK).cast("string")
    ).otherwise(_OPEN_PARTITION)


class HourlyTotals(StreamJob):
    """Append each phone's hourly totals once, two hours after the hour ends, and never update them.

    Hours are closed by an arrival-time watermark, the maximum `received_at` so far, so a probe whose
    clock runs ahead cannot close an hour early. Open hours are stored in a dedicated partition, the only
    one that a batch reads or replaces. Rejected rows go to `set_aside`.
    """

    READS = FLOW_COLUMNS
    CLOSES_AFTER = 3 * HOUR
    HOURS = Table(
        "hours",
        "hour_start timestamp, phone string, record_count bigint, up_flow bigint, down_flow bigint, is_closed boolean",
        _hourly_partition,
    )
    SET_ASIDE = Table("set_aside", f"{FLOW_RECORDS_SCHEMA}, reason string")

    def _deadline(self) -> Column:
        return F.unix_seconds("hour_start") + self.CLOSES_AFTER

    def update(self, batch: DataFrame, change: Change) -> None:
        watermark = change.progress.get("clock")
        reason = (
            F.when(F.col("phone").isNull(), "no_phone")
            .when(F.col("started_at").isNull(), "no_start_time")
            .when(F.unix_seconds("received_at") >= self._deadline(), "late")
            # This only happens if the input itself is delivered out of order.
            .when(self._deadline() <= watermark, "hour_closed")
        )
        rows = batch.withColumn("hour_start", utc_hour("started_at")).withColumn(
            "reason", reason
        )
        change.append(self.SET_ASIDE, rows.filter(all_not_null("reason")))
        hourly_totals = (
            rows.filter(~all_not_null("reason"))
            .withColumn("record_count", F.lit(1))
            .unionByName(
                self.store.read(self.HOURS, [_OPEN_PARTITION]), allowMissingColumns=True
            )
            .groupBy("hour_start", "phone")
            .agg(*totals("record_count", "up_flow", "down_flow"))
        )
        (new_watermark,) = batch.agg(
            F.greatest(F.unix_seconds(F.max("received_at")), F.lit(watermark))
        ).first()
        self._advance(change, hourly_totals, new_watermark)

    def close(self) -> None:
        """Finalize the hours that are still open. Call after the input has ended and the stream is stopped."""
        hourly_totals = self.store.read(self.HOURS, [_OPEN_PARTITION])
        (last_deadline,) = hourly_totals.agg(F.max(self._deadline())).first()
        if last_deadline is not None:
            with self.store.change() as change:
                self._advance(change, hourly_totals, last_deadline)

    def _advance(
        self, change: Change, hourly_totals: DataFrame, watermark: int | None
    ) -> None:
        change.replace(
            self.HOURS,
            hourly_totals.withColumn("is_closed", self._deadline() <= watermark),
            [_OPEN_PARTITION],
        )
        change.progress["clock"] = watermark

    def result(self) -> DataFrame:
        return with_total(
            self.store.read(self.HOURS, without=[_OPEN_PARTITION]).drop("is_closed")
        )

    def set_aside(self) -> DataFrame:
        """Return the records excluded from the hourly totals, each with its `reason`."""
        return self.store.read(self.SET_ASIDE)


class DailyLeaders(StreamJob):
    """Maintain a daily leaderboard of the top ten phones by traffic.

    Daily totals are stored for all phones, not just the top ten, because corrections can lower a
    ranked phone's total and bring back a phone that had dropped off the leaderboard.
    """

    READS = ("received_at", "started_at", "phone", "up_flow", "down_flow")
    PLACES = 10
    TOTALS = Table(
        "totals",
        "log_day date, phone string, total_flow bigint",
        partition_by_value("log_day"),
        regroup=True,
    )
    BOARDS = Table(
        "boards", "log_day date, day_rank int, phone string, total_flow bigint"
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_rows = stream.filter(all_not_null("phone", "started_at"))
        return valid_rows.select(
            utc_day("started_at").alias("log_day"),
            "phone",
            flow_bytes().alias("total_flow"),
        )

    def update(self, batch: DataFrame, change: Change) -> None:
        days = self.TOTALS.parts_of(batch)
        by_phone = (
            self.store.read(self.TOTALS, days)
            .unionByName(batch)
            .groupBy("log_day", "phone")
        )
        merged = change.replace(self.TOTALS, by_phone.agg(*totals("total_flow")), days)
        top_phones = top_rows(
            merged, ["log_day"], total_desc_order(), self.PLACES, "day_rank"
        )
        change.replace(
            self.BOARDS,
            self.result()
            .filter(~is_in_dates(F.col("log_day"), days))
            .unionByName(top_phones),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.BOARDS)


_USAGE_KEYS = ["phone", "usage_month"]


def _sum_monthly_usage(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_USAGE_KEYS).agg(*totals("used_flow"))


class CapAlerts(StreamJob):
    """Alert once per threshold when a phone's traffic, by calendar month of arrival, reaches a percentage of the cap.

    Input must be in `received_at` order. Rows with the same timestamp are counted together and may span
    batches, so the latest timestamp's rows are buffered until a later one arrives or the job is closed.
    Corrections neither retract an alert nor let it fire again. Most phones only need a sum: records are
    sorted to find the crossing time only for phones that may reach a new threshold within the batch.
    """

    READS = ("received_at", "phone", "up_flow", "down_flow")
    USAGE = Table(
        "usage",
        "phone string, usage_month date, used_flow bigint",
        partition_by_value("usage_month"),
        combine=_sum_monthly_usage,
    )
    ALERTS = Table(
        "alerts",
        "phone string, usage_month date, cap_percent int, reached_at timestamp, used_flow bigint",
        partition_by_value("usage_month"),
    )
    HELD = Table(
        "held", "phone string, usage_month date, received_at timestamp, bytes bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cap: int = 10_000_000,
        percents: tuple[int, ...] = (80, 100),
    ):
        super().__init__(spark, root)
        self.cap = cap
        self.percents = percents

    def prepare(self, stream: DataFrame) -> DataFrame:
        month = F.trunc(utc_day("received_at"), "month").alias("usage_month")
        return stream.filter(all_not_null("phone")).select(
            "phone", month, "received_at", flow_bytes().alias("bytes")
        )

    def update(self, batch: DataFrame, change: Change) -> None:
        rows = batch.unionByName(self.store.read(self.HELD))
        (latest_micros,) = rows.agg(F.unix_micros(F.max("received_at"))).first()
        is_latest = F.col("received_at") == F.timestamp_micros(
            F.lit(latest_micros).cast("long")
        )
        change.replace(
            self.HELD,
            rows.filter(is_latest)
            .groupBy(*_USAGE_KEYS, "received_at")
            .agg(*totals("bytes")),
        )
        self._count(rows.filter(~is_latest), change)

    def close(self) -> None:
        """Flush the buffered rows. Call after the input has ended and the stream is stopped."""
        buffered = self.store.read(self.HELD)
        if not buffered.isEmpty():
            with self.store.change() as change:
                self._count(buffered, change)
                change.replace(self.HELD, buffered.limit(0))

    def _count(self, batch: DataFrame, change: Change) -> None:
        positive_bytes = F.sum(F.greatest("bytes", F.lit(0))).alias("rise")
        batch_usage = change.hold(
            batch.groupBy(*_USAGE_KEYS).agg(
                F.sum("bytes").alias("used_flow"), positive_bytes
            )
        )
        months = change.merge(self.USAGE, batch_usage)
        candidate_accounts = change.hold(self._at_risk(batch_usage, months))
        # Counting also tells the optimizer whether the accounts are few enough to broadcast.
        if candidate_accounts.count():
            change.append(self.ALERTS, self._crossings(batch, candidate_accounts))

    def _at_risk(self, added: DataFrame, months: list[str]) -> DataFrame:
        """Find the accounts that would reach a new threshold if the batch's negative corrections were ignored."""
        return (
            added.drop("used_flow")
            .unionByName(self.store.read(self.USAGE, months), allowMissingColumns=True)
            .unionByName(
                self.store.read(self.ALERTS, months).drop("used_flow"),
                allowMissingColumns=True,
            )
            .groupBy(*_USAGE_KEYS)
            .agg(
                sum_or_zero("used_flow").alias("used_before"),
                F.zeroifnull(F.max("cap_percent")).alias("alerted_percent"),
                *totals("rise"),
            )
            .filter(
                F.array_size(self._new_percents(F.col("used_before") + F.col("rise")))
                > 0
            )
            .drop("rise")
        )

    def _new_percents(self, usage: Column) -> Column:
        """Return the percentage thresholds that `usage` reaches and that have not yet triggered an alert."""
        reached_thresholds = [
            F.when(
                (usage >= -(-self.cap * percent // 100))
                & (F.col("alerted_percent") < percent),
                percent,
            )
            for percent in self.percents
        ]
        return F.array_compact(F.array(*reached_thresholds))

    def _crossings(self, batch: DataFrame, accounts: DataFrame) -> DataFrame:
        """Find the first timestamp in the batch at which each account's cumulative usage reaches each new threshold."""
        deltas = (
            batch.join(accounts, _USAGE_KEYS)
            .groupBy(*accounts.columns, "received_at")
            .agg(*totals("bytes"))
        )
        return (
            sliced_running_sums(
                deltas,
                _USAGE_KEYS,
                time_slot("received_at", HOUR),
                ["received_at"],
                so_far=F.col("bytes"),
            )
            .withColumn("used_flow", F.col("used_before") + F.col("so_far"))
            .withColumn(
                "cap_percent", F.explode(self._new_percents(F.col("used_flow")))
            )
            .groupBy(*_USAGE_KEYS, "cap_percent")
            .agg(
                F.min("received_at").alias("reached_at"),
                F.min_by("used_flow", "received_at").alias("used_flow"),
            )
        )

    def result(self) -> DataFrame:
        return self.store.read(self.ALERTS)

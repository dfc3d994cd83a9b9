"""Streaming jobs over individual flows. Both require input in `received_at` order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.flows import has_site, is_error, all_not_null, site
from cellmeter.functions.times import DAY, MINUTE, floor_millis, shifted, time_slot
from cellmeter.operators.versions import deduplicate_new_flows, split_by_batch_keys
from cellmeter.sinks.store import Change, Table, day_and_bucket
from cellmeter.sources.tables import FLOW_COLUMNS, FLOW_RECORDS_SCHEMA
from cellmeter.streaming.job import StreamJob


class FirstArrivals(StreamJob):
    """Deduplicate flows, emitting only the first record received no matter how late a duplicate arrives."""

    READS = FLOW_COLUMNS
    FLOWS = Table("flows", FLOW_RECORDS_SCHEMA)

    def update(self, batch: DataFrame, change: Change) -> None:
        change.append(self.FLOWS, deduplicate_new_flows(batch, self.result()))

    def result(self) -> DataFrame:
        return self.store.read(self.FLOWS)


def _request_partition(instant: Column | str = "started_at") -> Column:
    return day_and_bucket(instant, "phone", "site")


class RetryMatches(StreamJob):
    """Match each failed request to the first success for the same phone and site within the next minute.

    Either may arrive first and arbitrarily late, so successes are retained and matches can be updated.
    """

    READS = ("received_at", "flow_id", "started_at", "phone", "host", "status")
    RETRY_WITHIN = MINUTE
    # Requests for one phone and site are split into time buckets of this length and matched by separate tasks.
    PIECE = 10 * MINUTE
    PIECE_KEY = ("phone", "site", "piece")
    SEEN = Table("seen", "flow_id bigint")
    SUCCESSES = Table(
        "successes",
        "flow_id bigint, phone string, site string, started_at timestamp",
        lambda: time_slot("started_at", DAY),
        regroup=True,
    )
    FAILURES = Table(
        "failures",
        f"{SUCCESSES.schema}, retry struct<started_at: timestamp, flow_id: bigint>",
        _request_partition,
        regroup=True,
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        site_col = F.when(has_site(), site()).alias("site")
        return stream.select(
            "flow_id", "received_at", "phone", site_col, "started_at", "status"
        )

    def update(self, batch: DataFrame, change: Change) -> None:
        new_flows = change.hold(
            deduplicate_new_flows(batch, self.store.read(self.SEEN))
        )
        requests = new_flows.filter(
            all_not_null("phone", "site", "started_at", "status")
        )
        failures = requests.filter(is_error())
        successes = requests.filter(~is_error())
        partitions = self._parts_in_reach(requests)
        affected, unaffected = split_by_batch_keys(
            self.store.read(self.FAILURES, partitions),
            requests.select("phone", "site").distinct(),
        )

        # Stored failures were already matched against stored successes, so look those up only for new failures.
        failure_keys = self._asking(failures).select(*self.PIECE_KEY).distinct()
        days = {label.partition("_")[0] for label in partitions}
        stored_candidates = self._offers(self.store.read(self.SUCCESSES, days)).join(
            failure_keys, list(self.PIECE_KEY), "semi"
        )
        matched = self._match(
            self._asking(affected.unionByName(failures, allowMissingColumns=True)),
            stored_candidates.unionByName(self._offers(successes)),
        )
        change.replace(
            self.FAILURES,
            unaffected.unionByName(matched.select(*unaffected.columns)),
            partitions,
        )
        change.append(self.SUCCESSES, successes)
        change.append(self.SEEN, new_flows)

    def _parts_in_reach(self, requests: DataFrame) -> list[str]:
        partition_cols = [
            _request_partition(shifted("started_at", sign * self.RETRY_WITHIN))
            for sign in (-1, 1)
        ]
        return [
            label
            for (label,) in requests.select(F.explode(F.array(*partition_cols)))
            .distinct()
            .collect()
        ]

    def _asking(self, failures: DataFrame) -> DataFrame:
        return failures.withColumn("piece", time_slot("started_at", self.PIECE))

    def _offers(self, successes: DataFrame) -> DataFrame:
        """Build retry candidates per time bucket. A success in a bucket's first minute also joins the previous one."""
        buckets = F.sequence(
            time_slot(shifted("started_at", -self.RETRY_WITHIN), self.PIECE),
            time_slot("started_at", self.PIECE),
        )
        candidate = F.struct("started_at", "flow_id").alias("offer")
        return successes.select(
            "phone", "site", "started_at", candidate, F.explode(buckets).alias("piece")
        )

    def _match(self, failures: DataFrame, candidates: DataFrame) -> DataFrame:
        """Update each failure's `retry` with an as-of join, using one descending window to avoid a pairwise join."""
        # Failures sort first on timestamp ties, since a retry must start strictly later.
        descending_window = (
            Window.partitionBy(*self.PIECE_KEY)
            .orderBy(F.desc("started_at"), F.col("offer").isNotNull())
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        is_within_tolerance = F.col("next.started_at") <= shifted(
            "started_at", self.RETRY_WITHIN
        )
        return (
            failures.unionByName(candidates, allowMissingColumns=True)
            .withColumn("next", F.min("offer").over(descending_window))
            .filter(F.col("offer").isNull())
            .withColumn(
                "retry", F.least("retry", F.when(is_within_tolerance, F.col("next")))
            )
        )

    def result(self) -> DataFrame:
        wait_ms = floor_millis(
            F.unix_micros("retry.started_at") - F.unix_micros("started_at")
        )
        return self.store.read(self.FAILURES).select(
            "flow_id",
            "phone",
            "site",
            F.col("retry.flow_id").alias("retry_flow_id"),
            wait_ms.alias("wait_ms"),
        )

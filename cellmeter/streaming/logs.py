"""Streaming jobs over raw log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter import storage
from cellmeter.operators.parsing import (
    is_accepted,
    is_skipped,
    parse_log,
    parse_routed_log,
)
from cellmeter.operators.totals import (
    COUNTED_TOTALS_SCHEMA,
    REJECTS_SCHEMA,
    add_counted_totals,
    select_rejects,
    select_totals,
    aggregate_lines,
    with_total,
)
from cellmeter.sinks.store import Change, Table
from cellmeter.streaming.job import StreamJob, build_checkpointed_writer


class PhoneTotals(StreamJob):
    """Maintain running per-phone totals from a stream of `file_path` and `line`."""

    READS = ("file_path", "line")
    TOTALS = Table("totals", COUNTED_TOTALS_SCHEMA, combine=add_counted_totals)
    QUARANTINE = Table("quarantine", REJECTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = parse_log(stream).filter(~is_skipped())
        return parsed.select(
            "phone", "up_flow", "down_flow", "reason", "file_path", "line"
        )

    def update(self, batch: DataFrame, change: Change) -> None:
        aggregated = change.hold(aggregate_lines(batch))
        change.merge(self.TOTALS, select_totals(aggregated))
        change.append(self.QUARANTINE, select_rejects(aggregated))

    def result(self) -> DataFrame:
        return with_total(self.store.read(self.TOTALS))

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, each with its source file and `reason`."""
        return self.store.read(self.QUARANTINE)


class PrefixRouter:
    """Append each record from a stream of `entry_id` and `line` to the partition for its prefix bucket.

    The quarantine is another partition of the same file sink, whose metadata log gives exactly-once
    output across all routes. There is no shuffle, so writes for a skewed bucket are spread over all tasks.
    """

    QUARANTINE_ROUTE = "quarantine"
    SCHEMA = "entry_id bigint, phone string, up_flow bigint, down_flow bigint, reason string, line string, route string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.out = f"{root}/routes"

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without a `trigger_interval`, it processes the available data and stops."""
        route = F.when(is_accepted(), F.col("bucket").cast("string")).otherwise(
            self.QUARANTINE_ROUTE
        )
        routed = (
            parse_routed_log(stream)
            .filter(~is_skipped())
            .withColumns(
                {"route": route, "line": F.when(~is_accepted(), F.col("line"))}
            )
            .select(
                "entry_id", "phone", "up_flow", "down_flow", "reason", "line", "route"
            )
        )
        return (
            build_checkpointed_writer(routed, self.root, trigger_interval)
            .partitionBy("route")
            .format("parquet")
            .start(self.out)
        )

    def _routed(self) -> DataFrame:
        paths = [self.out] if storage.exists(self.spark, self.out) else []
        return self.spark.read.schema(self.SCHEMA).parquet(*paths)

    def result(self) -> DataFrame:
        """Return the routed records, each with the `bucket` of its output partition."""
        records = self._routed().filter(F.col("route") != self.QUARANTINE_ROUTE)
        bucket = F.col("route").try_cast("int").alias("bucket")
        return with_total(
            records.select("entry_id", bucket, "phone", "up_flow", "down_flow")
        )

    def quarantine(self) -> DataFrame:
        """Return the lines with an invalid number or prefix, each with its `reason`."""
        return (
            self._routed()
            .filter(F.col("route") == self.QUARANTINE_ROUTE)
            .select("entry_id", "reason", "line")
        )

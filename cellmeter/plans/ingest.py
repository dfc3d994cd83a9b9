"""Load raw log lines into a typed table partitioned by day."""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.errors import ReconciliationError
from cellmeter.operators.parsing import (
    is_accepted,
    is_rejected,
    is_skipped,
    parse_log,
    with_typed_fields,
)
from cellmeter.sinks.store import Store, Table

QUARANTINE = "quarantine"
# Holds only the latest load's skipped lines, so that every outcome can be counted from the written data.
SKIPPED = "skipped"


def _line_partition() -> Column:
    return (
        F.when(is_accepted(), F.col("log_day").cast("string"))
        .when(is_skipped(), SKIPPED)
        .otherwise(QUARANTINE)
    )


# Rejected and skipped lines get their own partitions, so that a load is parsed and written in a single pass.
LINES = Table(
    "lines",
    "entry_id bigint, log_day date, started_at timestamp, phone string, access_point string, ip string, "
    "host string, category string, up_packets bigint, down_packets bigint, up_flow bigint, "
    "down_flow bigint, status int, reason string, line string",
    _line_partition,
    regroup=True,
)


@dataclass(frozen=True)
class LoadCounts:
    """Line counts by outcome for one load. `known` counts lines already stored by an earlier load."""

    accepted: int
    rejected: int
    skipped: int
    known: int


class TypedLog:
    """The raw log as a typed table. Lines whose `entry_id` is already stored are ignored, so loads may overlap."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    def records(self, days: list[str] | None = None) -> DataFrame:
        """Return accepted lines, optionally restricted to `days`. `log_day` is null without a valid start time."""
        return self.store.read(LINES, days, without=(QUARANTINE, SKIPPED)).drop(
            "reason", "line"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines, each with its `reason`."""
        return self.store.read(LINES, [QUARANTINE]).select("entry_id", "reason", "line")

    def load(self, log_lines: DataFrame) -> LoadCounts:
        """Append the new lines. Nothing is committed unless the outcome counts reconcile with the input count."""
        line_count, min_id, max_id = log_lines.agg(
            F.count("*"), F.min("entry_id"), F.max("entry_id")
        ).first()
        existing = self.store.read(LINES, without=[SKIPPED]).filter(
            F.col("entry_id").between(min_id, max_id)
        )
        duplicate_count = (
            0
            if existing.isEmpty()
            else log_lines.join(existing, "entry_id", "semi").count()
        )
        new_lines = (
            log_lines.join(existing, "entry_id", "anti")
            if duplicate_count
            else log_lines
        )
        typed = with_typed_fields(parse_log(new_lines)).withColumn(
            "line", F.when(is_rejected(), F.col("line"))
        )
        with self.store.change() as change:
            written = change.replace(LINES, typed, [SKIPPED])
            outcomes = written.agg(
                F.count_if(is_accepted()),
                F.count_if(is_rejected()),
                F.count_if(is_skipped()),
            )
            counts = LoadCounts(*outcomes.first(), duplicate_count)
            if sum(astuple(counts)) != line_count:
                raise ReconciliationError(
                    f"{counts} does not add up to {line_count} lines"
                )
        return counts

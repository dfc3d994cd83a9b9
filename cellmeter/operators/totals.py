"""Per-phone traffic totals and the sort orders used in reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.measures import sum_or_zero, totals
from cellmeter.operators.parsing import if_accepted, is_accepted, null_if_accepted

TOTALS_COLUMNS = ("phone", "up_flow", "down_flow", "total_flow")
# Totals that include the number of source lines.
COUNTED_MEASURES = ("line_count", "up_flow", "down_flow")
COUNTED_TOTALS_SCHEMA = (
    "phone string, line_count bigint, up_flow bigint, down_flow bigint"
)
REJECTS_SCHEMA = "file_path string, line string, reason string, line_count bigint"


def with_total(rows: DataFrame) -> DataFrame:
    """Add `total_flow`, the sum of upload and download traffic."""
    return rows.withColumn("total_flow", F.col("up_flow") + F.col("down_flow"))


def sum_by_phone(records: DataFrame) -> DataFrame:
    """Sum traffic by exact phone string. With partial aggregation, a hot key adds no extra cost."""
    return with_total(records.groupBy("phone").agg(*totals("up_flow", "down_flow")))


def add_counted_totals(rows: DataFrame) -> DataFrame:
    """Sum rows matching `COUNTED_TOTALS_SCHEMA` into one row per phone."""
    return rows.groupBy("phone").agg(*totals(*COUNTED_MEASURES))


def aggregate_lines(
    parsed: DataFrame, *keys: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Sum accepted lines and group the rest in a single pass over the input.

    Accepted lines are aggregated to one row per phone and `keys`. Other lines keep their `file_path`, `line`
    and `reason`. `also` lists extra aggregates. Split the result with `select_totals` and `select_rejects`.
    """
    group_cols = [
        if_accepted("phone"),
        *keys,
        "reason",
        null_if_accepted("file_path"),
        null_if_accepted("line"),
    ]
    sums = [
        sum_or_zero(if_accepted(name)).alias(name) for name in ("up_flow", "down_flow")
    ]
    return parsed.groupBy(*group_cols).agg(
        F.count("*").alias("line_count"), *sums, *also
    )


def select_totals(aggregated: DataFrame) -> DataFrame:
    """Return the totals from the output of `aggregate_lines`."""
    return with_total(
        aggregated.filter(is_accepted()).drop("reason", "file_path", "line")
    )


def select_rejects(aggregated: DataFrame) -> DataFrame:
    """Return unaccepted lines from `aggregate_lines` as `REJECTS_SCHEMA`. Duplicate lines in a file share a row."""
    return aggregated.filter(~is_accepted()).select(
        "file_path", "line", "reason", "line_count"
    )


def phone_order() -> list[Column]:
    """Order by phone ascending, comparing UTF-8 bytes, so "10" precedes "9"."""
    return [F.asc("phone")]


def total_desc_order() -> list[Column]:
    """Order by total descending, breaking ties by phone to keep reports deterministic."""
    return [F.desc("total_flow"), F.asc("phone")]


def total_order() -> list[Column]:
    """Like `total_desc_order`, with an extra tiebreaker for duplicate phones."""
    return [*total_desc_order(), F.asc("up_flow")]


def sort_by_phone(rows: DataFrame) -> DataFrame:
    """Sort totals in `phone_order`."""
    return rows.orderBy(*phone_order())


def sort_by_total(rows: DataFrame) -> DataFrame:
    """Sort totals in `total_order`, keeping all tied rows."""
    return rows.orderBy(*total_order())

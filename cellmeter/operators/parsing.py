"""Parse text lines into traffic records, and tag invalid lines with a reject reason.

Every function takes a DataFrame, batch or streaming, with a `line` column and preserves its other columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.phones import prefix_bucket
from cellmeter.functions.text import (
    TAB,
    null_if_empty,
    parse_digits,
    parse_long,
    split_tab_fields,
    strip_byte_order_mark,
)
from cellmeter.functions.times import utc_day

# The fields of a full log line, in order.
LOG_FIELDS = (
    "started_at",
    "phone",
    "access_point",
    "ip",
    "host",
    "category",
    "up_packets",
    "down_packets",
    "up_flow",
    "down_flow",
    "status",
)
MIN_LOG_FIELDS = 5
MIN_TOTALS_FIELDS = 3

SHORT = "short"
BAD_UP = "bad_up"
BAD_DOWN = "bad_down"
BAD_PREFIX = "bad_prefix"


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier, so that downstream filters do not recompute them.

    Catalyst pushes a filter through a projection by inlining the projected expressions, so a line
    would be split once per reference to its fields. It does not push through a generator. Parsing
    is about six times faster this way, and stays in a single codegen stage.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def is_accepted() -> Column:
    """True for parsed lines that have no reject reason."""
    return F.col("reason").isNull()


def is_skipped() -> Column:
    """True for log lines that are null or have too few fields to be a record. These are not errors."""
    return F.col("reason").eqNullSafe(SHORT)


def is_rejected() -> Column:
    """True for log lines that have enough fields to be a record but fail validation."""
    return ~is_accepted() & ~is_skipped()


def if_accepted(name: str) -> Column:
    """Return the named column for accepted lines, and null otherwise."""
    return F.when(is_accepted(), F.col(name)).alias(name)


def null_if_accepted(name: str) -> Column:
    """Return null for accepted lines, and the named column otherwise."""
    return F.when(~is_accepted(), F.col(name)).alias(name)


def log_field(name: str) -> Column:
    """Return the element of `fields` at the named field's position in `LOG_FIELDS`."""
    return F.get("fields", LOG_FIELDS.index(name))


def log_field_from_end(name: str) -> Column:
    """Like `log_field`, but index from the end of the line."""
    return F.try_element_at("fields", F.lit(LOG_FIELDS.index(name) - len(LOG_FIELDS)))


def _reject_reason(min_fields: int) -> Column:
    return (
        F.when(F.coalesce(F.array_size("fields"), F.lit(0)) < min_fields, SHORT)
        .when(F.col("up_flow").isNull(), BAD_UP)
        .when(F.col("down_flow").isNull(), BAD_DOWN)
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Add `fields`, the tab-separated fields without trailing empty ones, and `field_count`."""
    split_lines = with_pushdown_barrier(lines, fields=split_tab_fields(F.col("line")))
    return split_lines.withColumn("field_count", F.array_size("fields"))


def drop_short_lines(split_lines: DataFrame) -> DataFrame:
    """Filter the output of `split_fields` to rows with at least `MIN_LOG_FIELDS` fields."""
    return split_lines.filter(F.col("field_count") >= MIN_LOG_FIELDS)


def with_prefix_bucket(df: DataFrame) -> DataFrame:
    """Add the `bucket` of each row's phone, or null if its prefix is invalid."""
    return with_pushdown_barrier(df, bucket=prefix_bucket(F.col("phone")))


def parse_log(lines: DataFrame) -> DataFrame:
    """Add `phone`, `up_flow`, `down_flow` and `reason`, which is null for accepted lines.

    Collectors omit middle fields, so the phone is indexed from the left and the byte counts from
    the right. A line with an empty status therefore has its counts read one field too far left;
    `analytics.audits.misaligned_field_traffic` measures the impact.
    """
    parsed = with_pushdown_barrier(
        split_fields(lines),
        phone=log_field("phone"),
        up_flow=parse_long(log_field_from_end("up_flow")),
        down_flow=parse_long(log_field_from_end("down_flow")),
    )
    return parsed.withColumn("reason", _reject_reason(MIN_LOG_FIELDS))


def parse_routed_log(lines: DataFrame) -> DataFrame:
    """Like `parse_log`, but also add `bucket` and reject lines where it is null."""
    prefix_reason = F.when(F.col("bucket").isNull(), BAD_PREFIX)
    return with_prefix_bucket(parse_log(lines)).withColumn(
        "reason", F.coalesce("reason", prefix_reason)
    )


def extract_records(lines: DataFrame) -> DataFrame:
    """Return the accepted log lines with their `phone`, `up_flow` and `down_flow`."""
    return parse_log(lines).filter(is_accepted()).drop("reason")


def with_typed_fields(parsed: DataFrame) -> DataFrame:
    """Add the remaining `LOG_FIELDS` and `log_day` to the output of `parse_log`.

    The middle fields are unambiguous only when a line has every field, and are null otherwise.
    """
    has_all_fields = F.col("field_count") == len(LOG_FIELDS)
    text_cols = {
        name: null_if_empty(log_field(name))
        for name in ("access_point", "ip", "host", "category")
    }
    packet_cols = {
        name: parse_long(log_field(name)) for name in ("up_packets", "down_packets")
    }
    epoch_millis = parse_digits(strip_byte_order_mark(log_field("started_at")), 13)
    return (
        parsed.withColumns(
            {
                name: F.when(has_all_fields, value)
                for name, value in (text_cols | packet_cols).items()
            }
        )
        .withColumn("status", parse_digits(log_field_from_end("status"), 3).cast("int"))
        .withColumn("started_at", F.timestamp_millis(epoch_millis))
        .withColumn("log_day", utc_day("started_at"))
    )


def parse_totals(lines: DataFrame) -> DataFrame:
    """Parse the lines of a totals report, adding `phone`, `up_flow`, `down_flow`, `stored_total` and `reason`.

    The stored total is left as a string, because it may be stale or missing and is never relied on.
    """
    parsed = with_pushdown_barrier(
        with_pushdown_barrier(lines, fields=F.split("line", TAB)),
        phone=F.get("fields", 0),
        up_flow=parse_long(F.get("fields", 1)),
        down_flow=parse_long(F.get("fields", 2)),
    )
    return parsed.withColumns(
        {
            "stored_total": F.get("fields", 3),
            "reason": _reject_reason(MIN_TOTALS_FIELDS),
        }
    )


def extract_totals(lines: DataFrame) -> DataFrame:
    """Return the accepted lines of a totals report; duplicate phones remain separate rows."""
    return parse_totals(lines).filter(is_accepted()).drop("reason")

"""Data quality checks for dropped, misparsed, duplicate and late records, and their impact on the totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.flows import all_not_null
from cellmeter.functions.measures import sum_or_zero, totals
from cellmeter.functions.text import (
    TAB,
    parse_long,
    parse_long_lenient,
    strip_byte_order_mark,
)
from cellmeter.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_millis,
    shifted,
    time_slot,
    utc_day,
)
from cellmeter.operators.parsing import (
    LOG_FIELDS,
    with_pushdown_barrier,
    extract_records,
    is_accepted,
    is_rejected,
    is_skipped,
    log_field,
    log_field_from_end,
    parse_log,
    parse_totals,
    split_fields,
)
from cellmeter.operators.ranking import sliced_earlier_max
from cellmeter.operators.totals import with_total
from cellmeter.storage import materialize

LATE_THRESHOLD_SECONDS = HOUR
OUT_OF_ORDER_TOLERANCE_SECONDS = 10 * MINUTE


def delivery_quality(log_lines: DataFrame) -> DataFrame:
    """Count the skipped, rejected and accepted lines in each delivery."""
    deliveries = parse_log(log_lines).groupBy("collector", "file_path", "received_at")
    return deliveries.agg(
        F.count("*").alias("line_count"),
        F.count_if(is_skipped()).alias("skipped_lines"),
        F.count_if(is_rejected()).alias("rejected_lines"),
        F.count_if(is_accepted()).alias("accepted_lines"),
        F.count_if(is_accepted() & (F.col("field_count") != len(LOG_FIELDS))).alias(
            "odd_width_lines"
        ),
        sum_or_zero(F.when(is_accepted(), F.col("up_flow") + F.col("down_flow"))).alias(
            "total_flow"
        ),
    )


def misaligned_field_traffic(log_lines: DataFrame) -> DataFrame:
    """Measure misparsed traffic per phone on otherwise complete lines with an empty status.

    These lines are one field short, so the reports read the download packet count and the upload
    byte count as the two byte counts.
    """
    counter_cols = ("down_packets", "up_flow", "down_flow")
    split_lines = split_fields(log_lines.filter(F.col("line").endswith(TAB)))
    misaligned_lines = with_pushdown_barrier(
        split_lines.filter(F.col("field_count") == len(LOG_FIELDS) - 1),
        **{name: parse_long(log_field(name)) for name in counter_cols},
    ).filter(all_not_null(*counter_cols))
    return (
        misaligned_lines.groupBy(log_field("phone").alias("phone"))
        .agg(
            F.count("*").alias("shifted_lines"),
            F.sum(F.col("down_packets") + F.col("up_flow")).alias("counted_flow"),
            F.sum(F.col("up_flow") + F.col("down_flow")).alias("true_flow"),
        )
        .withColumn("missed_flow", F.col("true_flow") - F.col("counted_flow"))
    )


def recoverable_traffic(log_lines: DataFrame) -> DataFrame:
    """Report, per phone, the rejected lines and traffic that lenient parsing of byte counts can recover."""
    up_flow, down_flow = (
        parse_long_lenient(log_field_from_end(name))
        for name in ("up_flow", "down_flow")
    )
    return (
        parse_log(log_lines)
        .filter(is_rejected())
        .select("phone", F.try_add(up_flow, down_flow).alias("salvaged"))
        .groupBy("phone")
        .agg(
            F.count("*").alias("rejected_lines"),
            F.count("salvaged").alias("recoverable_lines"),
            sum_or_zero("salvaged").alias("recoverable_flow"),
        )
    )


def deduplicated_totals(log_lines: DataFrame) -> DataFrame:
    """Sum traffic per phone over deduplicated lines, reporting duplicate traffic separately.

    A leading byte-order mark and trailing tabs are ignored. Lines are compared by SHA-256 hash,
    so each distinct line shuffles a 32-byte digest instead of its text.
    """
    normalized_line = strip_byte_order_mark(F.array_join("fields", TAB))
    digest = F.unhex(F.sha2(normalized_line, 256)).alias("digest")
    flows = (
        extract_records(log_lines)
        .groupBy(digest, "phone", "up_flow", "down_flow")
        .count()
    )
    duplicate_count = F.col("count") - 1
    return (
        with_total(flows)
        .groupBy("phone")
        .agg(
            F.count("*").alias("flow_count"),
            *totals("up_flow", "down_flow", "total_flow"),
            F.sum(duplicate_count).alias("repeat_lines"),
            F.sum(duplicate_count * F.col("total_flow")).alias("repeat_flow"),
        )
    )


def _get_deliveries_to_compare(log_lines: DataFrame) -> DataFrame:
    """Return two rows per pair of consecutive deliveries of a file: the later (`sign` 1) and the earlier (-1)."""
    previous_at = F.lag("compared_at").over(
        Window.partitionBy("file_path").orderBy("compared_at")
    )
    sides = F.stack(F.lit(2), "compared_at", F.lit(1), "previous_at", F.lit(-1)).alias(
        "received_at", "sign"
    )
    return (
        log_lines.select("file_path", F.col("received_at").alias("compared_at"))
        .distinct()
        .withColumn("previous_at", previous_at)
        .filter(all_not_null("previous_at"))
        .select("*", sides)
    )


def redelivery_changes(log_lines: DataFrame) -> DataFrame:
    """Diff the lines of each redelivered file against its previous delivery.

    Only redelivered files are parsed. Net line counts are computed per SHA-256 hash, so line order is
    ignored, duplicates are counted, and no task has to process a whole file.
    """
    diff_keys = ["file_path", "compared_at", "previous_at"]
    parsed = parse_log(
        log_lines.join(
            materialize(_get_deliveries_to_compare(log_lines)),
            ["file_path", "received_at"],
        )
    )
    traffic = F.when(is_accepted(), F.col("up_flow") + F.col("down_flow"))
    line_deltas = parsed.groupBy(*diff_keys, F.unhex(F.sha2("line", 256))).agg(
        F.sum("sign").alias("surplus"),
        sum_or_zero(F.col("sign") * traffic).alias("flow_change"),
    )
    added = F.col("added_lines") > 0
    removed = F.col("removed_lines") > 0
    change = (
        F.when(added & removed, "rewritten")
        .when(added, "extended")
        .when(removed, "shortened")
        .otherwise("same")
    )
    return (
        line_deltas.groupBy(*diff_keys)
        .agg(
            F.sum(F.greatest("surplus", F.lit(0))).alias("added_lines"),
            F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("removed_lines"),
            *totals("flow_change"),
        )
        .withColumn("change", change)
        .withColumnRenamed("compared_at", "received_at")
    )


def _count_sort_violations(entries: DataFrame, lines_per_slice: int) -> DataFrame:
    """Count phone sort order violations within each file slice, then across slice boundaries."""
    file_keys = ["report_month", "file_path"]
    slice_window = Window.partitionBy(*file_keys, "slice").orderBy("report_line_id")
    file_window = Window.partitionBy(*file_keys).orderBy("slice")
    return (
        entries.withColumn("slice", F.floor(F.col("report_line_id") / lines_per_slice))
        .withColumn("descends", F.col("phone") < F.lag("phone").over(slice_window))
        .groupBy(*file_keys, "slice")
        .agg(
            F.count_if("descends").alias("inner_breaks"),
            F.min_by("phone", "report_line_id").alias("first_phone"),
            F.max_by("phone", "report_line_id").alias("last_phone"),
        )
        .withColumn(
            "descends", F.col("first_phone") < F.lag("last_phone").over(file_window)
        )
        .groupBy("report_month")
        .agg((F.sum("inner_breaks") + F.count_if("descends")).alias("order_breaks"))
    )


def audit_totals(totals_lines: DataFrame, lines_per_slice: int = 16_384) -> DataFrame:
    """Check each month's stored reports for malformed lines, stale totals, duplicate phones and sort violations."""
    parsed = with_total(parse_totals(totals_lines))
    stored_total = F.col("stored_total")
    is_stale = (
        is_accepted()
        & (stored_total != "")
        & ~parse_long(stored_total).eqNullSafe(F.col("total_flow"))
    )
    per_phone = parsed.groupBy(
        "report_month", F.when(is_accepted(), F.col("phone")).alias("phone")
    ).agg(
        F.count("*").alias("line_count"),
        F.count("reason").alias("rejected_lines"),
        F.count_if(is_stale).alias("stale_lines"),
        *totals("total_flow"),
    )
    count_cols = ["line_count", "rejected_lines", "stale_lines"]
    duplicate_count = F.count_if(
        all_not_null("phone") & (F.col("line_count") > 1)
    ).alias("repeated_phones")
    return (
        per_phone.groupBy("report_month")
        .agg(*totals(*count_cols, "total_flow"), duplicate_count)
        .join(
            _count_sort_violations(parsed.filter(is_accepted()), lines_per_slice),
            "report_month",
            "left",
        )
        .fillna({"order_breaks": 0})
        .select(
            "report_month", *count_cols, "repeated_phones", "order_breaks", "total_flow"
        )
    )


def delivery_lags(records: DataFrame) -> DataFrame:
    """Profile late and out-of-order records per gateway and arrival day.

    A record is out of order (`overtaken_records`) if another arrived strictly earlier but started more than
    ten minutes later. Records with a future start time (clock skew) do not advance the high-water mark.
    """
    lag_micros = F.unix_micros("received_at") - F.unix_micros("started_at")
    daily_keys = ["ip", utc_day("received_at").alias("received_day")]
    records = records.filter(all_not_null("ip"))
    arrivals = materialize(
        records.groupBy("ip", "received_at").agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("started_at").isNull()).alias("untimed_records"),
            F.count_if(lag_micros < 0).alias("ahead_records"),
            F.count_if(lag_micros > LATE_THRESHOLD_SECONDS * MICROS_PER_SECOND).alias(
                "late_records"
            ),
            F.max(lag_micros).alias("max_lag"),
            F.max(F.when(lag_micros >= 0, F.col("started_at"))).alias("newest"),
        )
    )
    daily_stats = arrivals.groupBy(*daily_keys).agg(
        *totals("record_count", "untimed_records", "ahead_records", "late_records"),
        floor_millis(F.max("max_lag")).alias("max_lag_ms"),
    )
    high_water_marks = sliced_earlier_max(
        arrivals, ["ip"], time_slot("received_at", HOUR), ["received_at"], "newest"
    )
    # The high-water mark always precedes a record's arrival, so only records with lag above the tolerance qualify.
    out_of_order_counts = (
        records.filter(lag_micros > OUT_OF_ORDER_TOLERANCE_SECONDS * MICROS_PER_SECOND)
        .groupBy("ip", "received_at", "started_at")
        .count()
        .join(high_water_marks, ["ip", "received_at"])
        .filter(
            F.col("earlier_max") > shifted("started_at", OUT_OF_ORDER_TOLERANCE_SECONDS)
        )
        .groupBy(*daily_keys)
        .agg(F.sum("count").alias("overtaken_records"))
    )
    return daily_stats.join(out_of_order_counts, ["ip", "received_day"], "left").fillna(
        {"overtaken_records": 0}
    )

"""Tables that are updated incrementally, one batch at a time.

Each batch is committed atomically and is idempotent. To recover from an interruption, replay the
batches from the start.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.errors import ReconciliationError
from cellmeter.functions.flows import all_not_null
from cellmeter.functions.measures import totals
from cellmeter.functions.text import escape_field, unescape_field
from cellmeter.functions.times import utc_day
from cellmeter.operators.parsing import if_accepted, is_skipped, parse_log, parse_totals
from cellmeter.operators.totals import (
    COUNTED_MEASURES,
    COUNTED_TOTALS_SCHEMA,
    REJECTS_SCHEMA,
    add_counted_totals,
    total_desc_order,
    select_rejects,
    select_totals,
    aggregate_lines,
    with_total,
)
from cellmeter.operators.versions import filter_to_key_range
from cellmeter.session import cached
from cellmeter.sinks.reports import write_totals
from cellmeter.sinks.store import (
    PART,
    Change,
    Store,
    Table,
    partition_by_value,
    partition_by_week,
    day_and_bucket,
)
from cellmeter.sources.tables import FLOW_COLUMNS, FLOW_RECORDS_SCHEMA
from cellmeter.sources.text import read_report, read_sections

REJECTED_LINES = Table("quarantine", REJECTS_SCHEMA)
DELIVERY_KEYS = ["file_path", "received_at"]


def _compare_with_applied(
    incoming: DataFrame, applied: DataFrame, keys: list[str]
) -> DataFrame:
    """Flag each batch entry with `is_new`, and with `differs` if it was already applied with different values."""
    values = F.struct(*incoming.drop(*keys).columns)
    previous = applied.select(F.struct(*keys).alias("applied"), values.alias("before"))
    compared = incoming.join(previous, F.struct(*keys) == F.col("applied"), "left")
    return compared.select(
        *incoming.columns,
        F.isnull("before").alias("is_new"),
        (values != F.col("before")).alias("differs"),
    )


def _summarise_batch(compared: DataFrame, label: Column) -> tuple[list[str], bool]:
    """Return the distinct labels of a batch's new entries, and whether all are new. Raises on a conflicting entry."""
    labels, applied_count, conflicting_path = compared.agg(
        F.collect_set(F.when(F.col("is_new"), label)),
        F.count_if(~F.col("is_new")),
        F.min(F.when(F.col("differs"), F.col("file_path"))),
    ).first()
    if conflicting_path is not None:
        raise ReconciliationError(
            f"{conflicting_path} has been applied before, with other content"
        )
    return sorted(labels), not applied_count


def _sum_lifetime_totals(rows: DataFrame) -> DataFrame:
    latest = F.max("last_received_at").alias("last_received_at")
    return rows.groupBy("phone").agg(
        *totals("opening_flow", "up_flow", "down_flow"), latest
    )


class LifetimeTotals:
    """All-time traffic per phone, bootstrapped from historical reports and then updated from daily logs."""

    TOTALS = Table(
        "totals",
        "phone string, opening_flow bigint, up_flow bigint, down_flow bigint, last_received_at timestamp",
        combine=_sum_lifetime_totals,
    )
    DELIVERIES = Table(
        "deliveries", "file_path string, received_at timestamp, line_count bigint"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    def totals(self) -> DataFrame:
        """Return one row per phone. `opening_flow` is the part of `total_flow` from the historical reports."""
        return with_total(self.store.read(self.TOTALS)).select(
            "phone",
            "opening_flow",
            "up_flow",
            "down_flow",
            "total_flow",
            "last_received_at",
        )

    def quarantine(self) -> DataFrame:
        """Return the report and log lines that failed to parse, each with its `reason`."""
        return self.store.read(REJECTED_LINES)

    def open(self, totals_lines: DataFrame) -> None:
        """Load the opening balances from historical report lines. No-op if they are already loaded."""
        if self.store.progress.get("opened"):
            return
        with self.store.change() as change:
            aggregated = change.hold(aggregate_lines(parse_totals(totals_lines)))
            opening_totals = select_totals(aggregated).withColumns(
                {
                    "opening_flow": F.col("total_flow"),
                    "last_received_at": F.lit(None).cast("timestamp"),
                }
            )
            change.merge(self.TOTALS, opening_totals)
            change.append(REJECTED_LINES, select_rejects(aggregated))
            change.progress["opened"] = True

    def merge_days(self, log_lines: DataFrame) -> list[str]:
        """Merge complete deliveries for any days, skipping those already applied. Returns the days of the new ones.

        Raises `ReconciliationError` if an applied delivery is replayed with a different line count.
        """
        incoming = log_lines.groupBy(*DELIVERY_KEYS).agg(
            F.count("*").alias("line_count")
        )
        with cached(
            _compare_with_applied(
                incoming, self.store.read(self.DELIVERIES), DELIVERY_KEYS
            )
        ) as deliveries:
            days, all_new = _summarise_batch(
                deliveries, utc_day("received_at").cast("string")
            )
            if not days:
                return days
            pending = deliveries.filter("is_new")
            if not all_new:
                log_lines = filter_to_key_range(log_lines, pending, "received_at").join(
                    pending, DELIVERY_KEYS, "semi"
                )
            with self.store.change() as change:
                latest = F.max("received_at").alias("last_received_at")
                aggregated = change.hold(
                    aggregate_lines(
                        parse_log(log_lines).filter(~is_skipped()), also=[latest]
                    )
                )
                change.merge(
                    self.TOTALS,
                    select_totals(aggregated).withColumn("opening_flow", F.lit(0)),
                )
                change.append(REJECTED_LINES, select_rejects(aggregated))
                change.append(self.DELIVERIES, pending)
        return days


def _get_latest_deliveries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("file_path").agg(F.max("received_at").alias("received_at"))


def _compute_net_totals(rows: DataFrame) -> DataFrame:
    """Sum additions and retractions per phone, dropping phones whose measures all net to zero."""
    return add_counted_totals(rows).filter(
        F.greatest(*[F.col(name) != 0 for name in COUNTED_MEASURES])
    )


class DeliveryTotals:
    """Per-phone totals in which a file's latest delivery supersedes its earlier ones.

    Each delivery's contribution is stored per phone, so it can be retracted without the original log.
    """

    TOTALS = Table("totals", COUNTED_TOTALS_SCHEMA, combine=_compute_net_totals)
    IN_FORCE = Table(
        "in_force",
        "file_path string, received_at timestamp",
        combine=_get_latest_deliveries,
    )
    SHARES = Table(
        "shares",
        f"{IN_FORCE.schema}, {COUNTED_TOTALS_SCHEMA}",
        partition_by_week("received_at"),
    )

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    def totals(self) -> DataFrame:
        """Return one row per phone that has a line in a current delivery."""
        return with_total(self.store.read(self.TOTALS))

    def in_force(self) -> DataFrame:
        """Return the `received_at` of the current delivery for each `file_path`."""
        return self.store.read(self.IN_FORCE)

    def apply(self, log_lines: DataFrame) -> None:
        """Apply complete deliveries in any order, ignoring those no newer than the file's current delivery."""
        # Keep invalid lines with a null phone, so that a delivery with no valid lines is still registered.
        lines = parse_log(log_lines).select(
            *DELIVERY_KEYS, *map(if_accepted, ("phone", "up_flow", "down_flow"))
        )
        agg_exprs = [F.count("*").alias("line_count"), *totals("up_flow", "down_flow")]
        with self.store.change() as change:
            incoming = change.hold(
                lines.groupBy(*DELIVERY_KEYS, "phone").agg(*agg_exprs)
            )
            newer = change.hold(
                _get_latest_deliveries(incoming)
                .join(
                    self.in_force().withColumnRenamed("received_at", "replaces"),
                    "file_path",
                    "left",
                )
                .filter(
                    F.col("replaces").isNull()
                    | (F.col("received_at") > F.col("replaces"))
                )
            )
            change.merge(self.IN_FORCE, newer)
            added = change.append(
                self.SHARES,
                incoming.filter(all_not_null("phone")).join(
                    newer, DELIVERY_KEYS, "semi"
                ),
            )
            change.merge(
                self.TOTALS,
                change.hold(
                    _compute_net_totals(added.unionByName(self._withdrawals(newer)))
                ),
            )

    def _withdrawals(self, deliveries: DataFrame) -> DataFrame:
        """Return retractions: the negated contributions of the superseded deliveries."""
        replaced = deliveries.filter(all_not_null("replaces")).select(
            "file_path", F.col("replaces").alias("received_at")
        )
        contributions = self.store.read(self.SHARES, self.SHARES.parts_of(replaced))
        negated = {name: -F.col(name) for name in COUNTED_MEASURES}
        return contributions.join(replaced, DELIVERY_KEYS, "semi").withColumns(negated)


class CurrentFlows:
    """The latest version of every flow, with the time at which the flow was first seen."""

    FLOWS = Table(
        "flows",
        f"{FLOW_RECORDS_SCHEMA}, first_received_at timestamp",
        lambda: day_and_bucket("received_at", "flow_id"),
        regroup=True,
    )

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    def flows(self) -> DataFrame:
        """Return one row per `flow_id`, with all columns of its latest record and `first_received_at`."""
        return self.store.read(self.FLOWS)

    def apply(self, records: DataFrame) -> None:
        """Upsert flow records in any order, rewriting only the day and bucket partitions of affected flows.

        Versions are compared using only IDs and timestamps. Full records are shuffled once, directly to their
        target partitions, where tombstones remove the superseded versions.
        """
        incoming = records.select(
            *FLOW_COLUMNS, F.col("received_at").alias("first_received_at")
        )
        with self.store.change() as change:
            tombstones = change.hold(self._notices(incoming, change))
            partitions = [
                partition
                for (partition,) in tombstones.filter("is_stored")
                .select(PART)
                .distinct()
                .collect()
            ]
            versions = self.store.read(self.FLOWS, partitions).unionByName(incoming)
            tagged = versions.withColumns(
                {PART: self.FLOWS.part(), "is_notice": F.lit(False)}
            )
            latest_first = Window.partitionBy(PART, "flow_id").orderBy(
                F.desc("received_at"), "is_notice"
            )
            unbounded_window = latest_first.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            first_seen = F.min("first_received_at").over(unbounded_window)
            merged = (
                tagged.unionByName(
                    tombstones.withColumn("is_notice", F.lit(True)),
                    allowMissingColumns=True,
                )
                .repartitionByRange(PART, "flow_id")
                .withColumns(
                    {
                        "version": F.row_number().over(latest_first),
                        "first_received_at": first_seen,
                    }
                )
                .filter("version = 1 AND NOT is_notice")
            )
            change.replace(self.FLOWS, merged, partitions, grouped=True)

    def _notices(self, incoming: DataFrame, change: Change) -> DataFrame:
        """Build a tombstone for each version of a flow that now has multiple versions.

        Each carries the version's partition and the flow's first and latest arrival times, and removes
        only records older than the latest.
        """
        version_cols = ["flow_id", "received_at", "first_received_at"]
        versions = incoming.select(*version_cols, F.lit(False).alias("is_stored"))
        if self.store.folders(self.FLOWS):
            flow_ids = change.hold(incoming.select("flow_id").distinct())
            matched = filter_to_key_range(self.flows(), flow_ids, "flow_id").join(
                flow_ids, "flow_id", "semi"
            )
            versions = versions.union(matched.select(*version_cols, F.lit(True)))
        flow_window = Window.partitionBy("flow_id")
        compared = versions.withColumns(
            {
                "latest": F.max("received_at").over(flow_window),
                "first_received_at": F.min("first_received_at").over(flow_window),
                "versions": F.count("*").over(flow_window),
            }
        )
        multi_version = compared.filter("versions > 1").withColumn(
            PART, self.FLOWS.part()
        )
        return multi_version.withColumn("received_at", F.col("latest")).select(
            PART, *version_cols, "is_stored"
        )


class DailyReports:
    """One text report per day, sorted by total traffic descending. Late records rebuild only the affected days.

    Probes can emit arbitrary text in the phone field, so it is written with `escape_field`.
    """

    REPORTS = Table("reports", "line string", partition_by_value("log_day"))
    QUARANTINE = Table("quarantine", f"{FLOW_RECORDS_SCHEMA}, reason string")
    FILES = Table(
        "files", "file_path string, file_size bigint, file_modification_time timestamp"
    )

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    def folders(self, days: list[str] | None = None) -> dict[str, str]:
        """Map each day to the directory of its current report, optionally restricted to `days`."""
        return {
            day: folder
            for day, (folder,) in self.store.folders(self.REPORTS, days).items()
        }

    def lines(self) -> DataFrame:
        """Return the lines of all current reports, each with its `log_day` and `line_pos`."""
        lines = self._by_day(
            read_report(self.store.spark, list(self.folders().values()))
        )
        return lines.select(
            "log_day", "phone", "up_flow", "down_flow", "total_flow", "line_pos"
        )

    def quarantine(self) -> DataFrame:
        """Return the records with a null phone or start time, each with its `reason`."""
        return self.store.read(self.QUARANTINE)

    def apply(self, batch_name: str, records: DataFrame) -> list[str]:
        """Apply a batch of flow records, unless `batch_name` was already applied. Returns the rebuilt days."""
        applied = self.store.progress.get("batches", [])
        if batch_name in applied:
            return []
        with self.store.change() as change:
            change.progress["batches"] = [*applied, batch_name]
            return self._add(records, change)

    def apply_files(self, source: str) -> list[str]:
        """Ingest the unprocessed Parquet files at `source`. Safe to rerun on a directory as new files arrive.

        Raises `ReconciliationError` if a processed file has changed. Returns the rebuilt days.
        """
        source_df = self.store.spark.read.schema(FLOW_RECORDS_SCHEMA).parquet(
            *storage.list_visible_paths(self.store.spark, source)
        )
        applied = self.store.read(self.FILES)
        records = source_df.select(
            "*", *[f"_metadata.{name}" for name in applied.columns]
        )
        with cached(
            _compare_with_applied(
                records.select(*applied.columns).distinct(), applied, ["file_path"]
            )
        ) as files:
            any_new, all_new = _summarise_batch(files, F.lit("new"))
            if not any_new:
                return []
            with self.store.change() as change:
                new_files = change.append(self.FILES, files.filter("is_new"))
                return self._add(
                    (
                        records
                        if all_new
                        else records.join(new_files, "file_path", "semi")
                    ),
                    change,
                )

    def _add(self, records: DataFrame, change: Change) -> list[str]:
        is_valid = all_not_null("phone", "started_at")
        reason = F.when(F.col("phone").isNull(), "no_phone").otherwise("no_start_time")
        batch_totals = change.hold(
            self._sum(
                records.filter(is_valid).withColumn("log_day", utc_day("started_at"))
            )
        )
        days = sorted(self.REPORTS.parts_of(batch_totals))
        existing_totals = self._by_day(
            read_sections(self.store.spark, list(self.folders(days).values()))
        )
        updated_totals = with_total(
            self._sum(
                existing_totals.select(*batch_totals.columns).unionByName(batch_totals)
            )
        )
        write_reports = partial(
            write_totals,
            updated_totals.withColumn(PART, self.REPORTS.part()),
            order=total_desc_order(),
            split_by=PART,
            phone_text=escape_field(F.col("phone")),
        )
        change.replace_files(self.REPORTS, write_reports, days)
        change.append(
            self.QUARANTINE, records.filter(~is_valid).withColumn("reason", reason)
        )
        return days

    @staticmethod
    def _by_day(lines: DataFrame) -> DataFrame:
        return lines.withColumns(
            {
                "log_day": F.col("section").cast("date"),
                "phone": unescape_field(F.col("phone")),
            }
        )

    @staticmethod
    def _sum(rows: DataFrame) -> DataFrame:
        return rows.groupBy("log_day", "phone").agg(*totals("up_flow", "down_flow"))

"""A tiered log archive that moves daily partitions to more compact storage as they age."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.errors import ReconciliationError, RejectedInputError
from cellmeter.functions.times import DAY, time_slot
from cellmeter.operators.parsing import extract_records
from cellmeter.operators.totals import sum_by_phone
from cellmeter.sinks.store import PART, Store, Table, partition_by_value
from cellmeter.sources import landing
from cellmeter.sources.listing import list_files
from cellmeter.sources.text import read_lines


def day_from_path() -> Column:
    """Return the epoch day of a file's innermost folder named like `2024-03-01` or `day=2024-03-01`, or null."""
    date_str = F.regexp_extract(
        "file_path", r".*/(?:\w+=)?([+-]?\d{4,6}-\d\d-\d\d)/", 1
    )
    return F.unix_date(date_str.try_cast("date")).cast("long")


class TieredArchive:
    """Stores recent lines with a fast codec, older ones with high compression, and the oldest only as per-phone totals.

    Days are counted from the epoch, and their age is relative to the latest day seen. A day is removed
    from its old tier in the same commit that adds it to the new one, and only if per-phone totals reconcile.
    """

    # The compression codec and age range, in days, of each tier that stores raw lines.
    TIERS = {
        Table("fast", "line string", partition_by_value("day")): ("lz4", range(7)),
        Table("dense", "line string", partition_by_value("day")): (
            "bzip2",
            range(7, 28),
        ),
    }
    TOTALS = Table(
        "totals",
        "phone string, up_flow bigint, down_flow bigint, total_flow bigint",
        combine=sum_by_phone,
    )
    FILES = Table(
        "files",
        "file_path string, stored_bytes bigint, modified_at timestamp, damaged boolean",
    )

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    def totals(self) -> DataFrame:
        """Return traffic totals per phone and `tier`."""
        tier_totals = self.store.read(self.TOTALS).select(
            F.lit(self.TOTALS.name).alias("tier"), "*"
        )
        for tier in self.TIERS:
            lines = self._lines(sum(self.store.folders(tier).values(), []))
            tier_totals = tier_totals.unionByName(
                sum_by_phone(extract_records(lines)).withColumn(
                    "tier", F.lit(tier.name)
                )
            )
        return tier_totals

    def apply(
        self,
        source: str,
        day: Column | None = None,
        today: int | None = None,
        before: datetime | None = None,
    ) -> None:
        """Ingest new files from a path or glob, and move aged days to the appropriate tier.

        A file is assigned to the UTC day of its modification time, unless `day` derives another from its
        `file_path`. `today` advances the current day without new files, and `before` defers files modified
        at or after that time to a later batch. Source files that were already ingested are not opened.

        A corrupt file contributes no rows and is retried once it changes. An ingested file whose size has
        changed raises `ReconciliationError`; a file without a day raises `RejectedInputError`.
        """
        files, metrics = self._new_files(
            source, time_slot("modified_at", DAY) if day is None else day, before
        )
        watermark_day = self.store.progress.get("today")
        today = max({watermark_day, today, metrics["latest"]} - {None}, default=None)
        if metrics["latest"] is None and today == watermark_day:
            return
        aged_partitions = {
            tier: {
                part: paths
                for part, paths in self.store.folders(tier).items()
                if today - int(part) not in ages
            }
            for tier, (_, ages) in self.TIERS.items()
        }
        aged_lines = self._lines(
            [
                path
                for parts in aged_partitions.values()
                for paths in parts.values()
                for path in paths
            ]
        )
        new_lines = landing.read_listed_lines_outer(files, also=["day"])
        damaged_path = F.when(
            F.col("file_state") == "damaged", F.col("file_path")
        ).alias("file_path")
        combined = storage.materialize(
            aged_lines.unionByName(new_lines.select("day", "line", damaged_path), True)
        )
        lines = combined.filter(F.col("line").isNotNull()).drop("file_path")
        damaged = combined.filter(F.col("file_path").isNotNull()).select(
            "file_path", F.lit(True).alias("damaged")
        )
        age, written_paths = today - F.col("day"), []

        def write_tier(codec: str, ages: range, path: str) -> None:
            tier_lines = (
                lines.filter(age.between(ages[0], ages[-1]))
                .withColumnRenamed("day", PART)
                .hint("rebalance", PART)
            )
            tier_lines.write.options(**storage.NO_SUCCESS_MARKER_OPTIONS).partitionBy(
                PART
            ).text(path, codec)
            written_paths.append(path)

        with self.store.change() as change:
            for tier, tier_config in self.TIERS.items():
                change.replace_files(
                    tier, partial(write_tier, *tier_config), aged_partitions[tier]
                )
            expired_lines = lines.filter(
                age >= max(ages.stop for _, ages in self.TIERS.values())
            )
            expired_totals = change.hold(sum_by_phone(extract_records(expired_lines)))
            change.merge(self.TOTALS, expired_totals)
            self._check(lines, self._lines(written_paths), expired_totals)
            change.append(
                self.FILES,
                files.join(damaged.hint("merge"), "file_path", "left").fillna(
                    False, "damaged"
                ),
            )
            change.progress["today"] = today

    def _new_files(
        self, source: str, day: Column, before: datetime | None
    ) -> tuple[DataFrame, dict]:
        """List the files to ingest, with their `latest` day. Tables with one row per file are never broadcast."""
        file_keys = ["file_path", "stored_bytes", "modified_at"]
        listed = landing.filter_readable_files(list_files(self.store.spark, source))
        if before is not None:
            listed = listed.filter(F.col("modified_at") < before)
        seen = self.store.read(self.FILES)
        ingested = seen.filter("NOT damaged").select(
            "file_path", F.col("stored_bytes").alias("taken_bytes")
        )
        unseen = listed.withColumn("day", day).join(
            seen.hint("merge"), file_keys, "anti"
        )
        files, metrics = storage.materialize_with_metrics(
            unseen.join(ingested.hint("merge"), "file_path", "left").filter(
                "taken_bytes IS DISTINCT FROM stored_bytes"
            ),
            latest=F.max("day"),
            changed=F.min(F.when(F.col("taken_bytes").isNotNull(), F.col("file_path"))),
            undated=F.min(F.when(F.col("day").isNull(), F.col("file_path"))),
        )
        if metrics["changed"]:
            raise ReconciliationError(
                f"{metrics['changed']} has changed since it was archived"
            )
        if metrics["undated"]:
            raise RejectedInputError(f"{metrics['undated']} belongs to no day")
        return files, metrics

    def _lines(self, folders: list[str]) -> DataFrame:
        day = F.regexp_extract("file_path", rf"/{PART}=(-?\d+)/[^/]*\z", 1).cast("long")
        return read_lines(self.store.spark, folders).select(day.alias("day"), "line")

    @staticmethod
    def _check(
        lines: DataFrame, written_lines: DataFrame, expired_totals: DataFrame
    ) -> None:
        negated_input = extract_records(lines).selectExpr(
            "phone", "-up_flow AS up_flow", "-down_flow AS down_flow"
        )
        output = (
            extract_records(written_lines)
            .select(*negated_input.columns)
            .union(expired_totals.select(*negated_input.columns))
        )
        if (
            not sum_by_phone(negated_input.union(output))
            .filter("up_flow != 0 OR down_flow != 0")
            .isEmpty()
        ):
            raise ReconciliationError(
                "the repacked days do not add up to their earlier form"
            )

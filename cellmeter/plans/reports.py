"""Report jobs: aggregate traffic logs per phone, and sort, merge or shard the totals.

Every output is published atomically and never overwrites an existing one. Invalid input is written
to `_quarantine/` inside the job's output, where it is hidden from readers of the report. In strict
mode it fails the job instead.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.errors import RejectedInputError
from cellmeter.functions.measures import int_div, sum_or_zero
from cellmeter.functions.phones import OTHER_BUCKET, PREFIX_RANGES
from cellmeter.operators.parsing import (
    is_skipped,
    parse_log,
    parse_routed_log,
    parse_totals,
    null_if_accepted,
)
from cellmeter.operators.ranking import running_sums
from cellmeter.operators.totals import (
    TOTALS_COLUMNS,
    phone_order,
    select_rejects,
    select_totals,
    aggregate_lines,
    total_order,
)
from cellmeter.session import JOB_SETTINGS, cached, settings
from cellmeter.sinks.reports import write_totals
from cellmeter.sources import landing
from cellmeter.sources.text import read_lines, read_totals

log = logging.getLogger(__name__)

# Suffixes that the main job and the sort job append to OUT for their sorted output.
SORTED_SUFFIX = "_sorted"
SORT_SUFFIX = "_sort"

# Side output paths, relative to the report directory.
QUARANTINE = "_quarantine/input"
REPORT_COUNTS = "_index/report_counts"
SHARD_INDEX = "_index/shards"
RUN_METADATA_FILE = "_RUN"

DAMAGED_FILE = "damaged_file"
SHARDS = 16


@dataclass(frozen=True)
class ReportOptions:
    """Options for aggregating logs into a report.

    strict: fail on a rejected line or corrupt file instead of quarantining it.
    single_file: write each output as one file.
    by_prefix: partition the totals into one `bucket=N` directory per group of phone prefixes.
    check_archives: include an archive only if it decompresses completely. Otherwise, files are read by
        Spark's text reader, and a corrupt one fails the job.
    """

    strict: bool = False
    single_file: bool = False
    by_prefix: bool = False
    check_archives: bool = False


def _quarantine(df: DataFrame, staging_dir: str, strict: bool) -> None:
    """Quarantine rejected input under the staging directory, or raise on it in strict mode."""
    rejects = select_rejects(df)
    if strict:
        if example := rejects.first():
            raise RejectedInputError(
                f"{example.reason} in {example.file_path}: {example.line!r}"
            )
        return
    metrics = Observation()
    storage.write_parquet(
        rejects.observe(metrics, sum_or_zero("line_count").alias("items")),
        f"{staging_dir}/{QUARANTINE}",
    )
    if rejected_count := metrics.get["items"]:
        log.info("%d unusable lines or files went to %s", rejected_count, QUARANTINE)


def _aggregate_logs(
    spark: SparkSession, source: str, options: ReportOptions
) -> DataFrame:
    parse = parse_routed_log if options.by_prefix else parse_log
    if options.check_archives:
        parsed = parse(landing.read_lines_outer(spark, source))
        file_error = F.when(F.col("file_state") == "damaged", DAMAGED_FILE)
        parsed = parsed.withColumn("reason", F.coalesce(file_error, "reason"))
    else:
        parsed = parse(read_lines(spark, source))
    return aggregate_lines(
        parsed.filter(~is_skipped()), *(["bucket"] if options.by_prefix else [])
    )


def _build_run_metadata(
    spark: SparkSession, source: str, options: ReportOptions
) -> str:
    return json.dumps(
        {"source": storage.qualify_path(spark, source), **asdict(options)}
    )


def _publish_sums(
    aggregated: DataFrame, source: str, out: str, options: ReportOptions
) -> None:
    spark = aggregated.sparkSession
    with storage.publishing(spark, out) as staging_dir:
        partition_col = "bucket" if options.by_prefix else None
        write_totals(
            select_totals(aggregated),
            staging_dir,
            split_by=partition_col,
            single_file=options.single_file,
        )
        if options.by_prefix:
            # Each bucket's downstream consumer expects a directory, even if the bucket is empty.
            for bucket in (*PREFIX_RANGES, OTHER_BUCKET):
                storage.make_folder(spark, f"{staging_dir}/bucket={bucket}")
        _quarantine(aggregated, staging_dir, options.strict)
        storage.write_text_file(
            spark,
            f"{staging_dir}/{RUN_METADATA_FILE}",
            _build_run_metadata(spark, source, options),
        )


def _publish_sorted(df: DataFrame, out: str, options: ReportOptions) -> None:
    with storage.publishing(df.sparkSession, out) as staging_dir:
        write_totals(
            df.select(*TOTALS_COLUMNS),
            staging_dir,
            total_order(),
            single_file=options.single_file,
        )


def _has_matching_totals(
    spark: SparkSession, source: str, out: str, options: ReportOptions
) -> bool:
    """Return True if `out` holds fully published totals computed from the same source and options."""
    metadata_path = f"{out}/{RUN_METADATA_FILE}"
    return (
        storage.is_published(spark, out)
        and storage.exists(spark, metadata_path)
        and storage.read_text_file(spark, metadata_path)
        == _build_run_metadata(spark, source, options)
    )


def sum_report(
    spark: SparkSession, source: str, out: str, options: ReportOptions = ReportOptions()
) -> str:
    """Write per-phone traffic totals for the logs at `source` to `out`, sorted by phone. Returns `out`."""
    with settings(spark, JOB_SETTINGS), cached(
        _aggregate_logs(spark, source, options)
    ) as aggregated:
        _publish_sums(aggregated, source, out, options)
    return out


def traffic_report(
    spark: SparkSession, source: str, out: str, options: ReportOptions = ReportOptions()
) -> str:
    """Write the `sum_report` output, plus a copy sorted by total descending to OUT_sorted. Returns that path.

    The logs are read once. If the same job was interrupted between its two outputs, it resumes from
    `out` without rereading the logs. Any other existing output is an error.
    """
    sorted_out = out.rstrip("/") + SORTED_SUFFIX
    storage.require_absent(spark, sorted_out)
    with settings(spark, JOB_SETTINGS):
        if _has_matching_totals(spark, source, out, options):
            _publish_sorted(read_totals(spark, out), sorted_out, options)
        else:
            with cached(_aggregate_logs(spark, source, options)) as aggregated:
                _publish_sums(aggregated, source, out, options)
                _publish_sorted(select_totals(aggregated), sorted_out, options)
    return sorted_out


def sort_report(
    spark: SparkSession,
    source: str,
    out: str,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> str:
    """Sort the lines of existing totals files by total descending and write them to OUT_sort. Returns that path.

    Totals are recomputed, duplicate phones remain separate lines, and nothing is written to `out`.
    """
    sorted_out = out.rstrip("/") + SORT_SUFFIX
    with settings(spark, JOB_SETTINGS):
        entries = parse_totals(read_lines(spark, source)).select(
            "phone",
            "up_flow",
            "down_flow",
            "reason",
            null_if_accepted("file_path"),
            null_if_accepted("line"),
            F.lit(1).cast("long").alias("line_count"),
            # Duplicate lines are interchangeable; this tiebreaker lets the sort spread them across tasks.
            F.monotonically_increasing_id().alias("read_order"),
        )
        with storage.publishing(spark, sorted_out) as staging_dir, cached(entries):
            write_totals(
                select_totals(entries),
                staging_dir,
                [*total_order(), F.asc("read_order")],
                single_file=single_file,
            )
            _quarantine(entries, staging_dir, strict)
    return sorted_out


def merge_reports(
    spark: SparkSession,
    sources: Sequence[str],
    out: str,
    *,
    strict: bool = False,
    single_file: bool = False,
) -> str:
    """Sum several totals reports into one, sorted by total descending. Returns `out`.

    The result is itself a totals report, so merges can be chained. `REPORT_COUNTS` records how many
    of the sources contain each phone.
    """
    if not sources:
        raise ValueError("there are no reports to merge")
    with settings(spark, JOB_SETTINGS):
        reports = [
            read_lines(spark, path).withColumn("report", F.lit(i))
            for i, path in enumerate(sources)
        ]
        report_count = F.count_distinct("report").cast("int").alias("report_count")
        aggregated = aggregate_lines(
            parse_totals(reduce(DataFrame.unionByName, reports)), also=[report_count]
        )
        with storage.publishing(spark, out) as staging_dir, cached(aggregated):
            merged = select_totals(aggregated)
            write_totals(merged, staging_dir, total_order(), single_file=single_file)
            _quarantine(aggregated, staging_dir, strict)
            storage.write_parquet(
                merged.select("phone", "report_count"), f"{staging_dir}/{REPORT_COUNTS}"
            )
    return out


def shard_report(phone_totals: DataFrame, out: str, num_shards: int = SHARDS) -> str:
    """Range-partition totals by phone into `shard=N` directories whose sizes differ by at most one phone.

    Prefix buckets are heavily skewed, so shards are better suited to parallel consumers. `SHARD_INDEX`
    records each shard's first and last phone. Returns `out`.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with storage.publishing(phone_totals.sparkSession, out) as staging_dir:
        ranked = running_sums(phone_totals, [], phone_order(), place=F.lit(1))
        shard = int_div((F.col("place") - 1) * num_shards, F.col("place_overall")).cast(
            "int"
        )
        is_first = (F.col("place") - 1) * num_shards % F.col(
            "place_overall"
        ) < num_shards
        with cached(
            ranked.select(
                shard.alias("shard"), is_first.alias("is_first"), *TOTALS_COLUMNS
            )
        ) as sharded:
            write_totals(
                sharded, staging_dir, split_by="shard", opens_section=F.col("is_first")
            )
            index = sharded.groupBy("shard").agg(
                F.min("phone").alias("first_phone"),
                F.max("phone").alias("last_phone"),
                F.count("*").alias("phone_count"),
            )
            storage.write_parquet(index, f"{staging_dir}/{SHARD_INDEX}")
    return out

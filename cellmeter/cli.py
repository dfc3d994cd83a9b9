"""Traffic reports and analytics for mobile network logs.

Exit codes: 0 on success, 1 if the job fails, -1 on invalid arguments.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields
from datetime import date, datetime, time, timezone
from inspect import getdoc, getmodule
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cellmeter import storage
from cellmeter.analytics import files as file_audits
from cellmeter.models import categories, load_forecast, segments, silence
from cellmeter.operators.totals import sum_by_phone
from cellmeter.plans import exports, files, reports
from cellmeter.plans.ageing import TieredArchive, day_from_path
from cellmeter.plans.incremental import (
    CurrentFlows,
    DailyReports,
    DeliveryTotals,
    LifetimeTotals,
)
from cellmeter.plans.ingest import TypedLog
from cellmeter.queries import catalog
from cellmeter.session import build_session
from cellmeter.sinks.store import Store
from cellmeter.sources import archive, landing, tables
from cellmeter.sources.text import read_lines, read_totals
from cellmeter.sources.watch import watch_lines, watch_table
from cellmeter.streaming import flows, logs, network, usage
from cellmeter.streaming.job import StreamJob

SUCCESS, FAILURE, WRONG_ARGUMENTS = 0, 1, -1

log = logging.getLogger("cellmeter")


class StoredTable(NamedTuple):
    """The class that manages a table, its input batch schema, and its read method."""

    keeper: type
    batch_schema: str
    read: Callable[..., DataFrame]


FLAGS = {
    "strict": "fail on unusable input instead of quarantining it",
    "single_file": "write each output as one file",
    "by_prefix": "split the totals into one folder per group of phone prefixes",
    "check_archives": "set damaged archives aside instead of failing on them",
}
INSPECTIONS = {
    "inventory": (landing.read_all_files, file_audits.file_inventory),
    "duplicates": (landing.read_files, file_audits.duplicate_files),
    "rejected-lines": (landing.read_located_lines, file_audits.rejected_lines),
    "evidence": (landing.read_located_lines, file_audits.top_phone_evidence),
}
STORED_TABLES = {
    "typed-log": StoredTable(TypedLog, tables.LOG_LINES_SCHEMA, TypedLog.records),
    "lifetime-totals": StoredTable(
        LifetimeTotals, tables.LOG_LINES_SCHEMA, LifetimeTotals.totals
    ),
    "delivery-totals": StoredTable(
        DeliveryTotals, tables.LOG_LINES_SCHEMA, DeliveryTotals.totals
    ),
    "current-flows": StoredTable(
        CurrentFlows, tables.FLOW_RECORDS_SCHEMA, CurrentFlows.flows
    ),
    "daily-reports": StoredTable(
        DailyReports, tables.FLOW_RECORDS_SCHEMA, DailyReports.lines
    ),
}
STREAMS = {
    "phone-totals": logs.PhoneTotals,
    "route-by-prefix": logs.PrefixRouter,
    "hourly-totals": usage.HourlyTotals,
    "daily-leaders": usage.DailyLeaders,
    "cap-alerts": usage.CapAlerts,
    "gateway-load": network.GatewayLoad,
    "gateway-outages": network.GatewayOutages,
    "access-point-visits": network.AccessPointVisits,
    "dedup-records": flows.FirstArrivals,
    "retry-matches": flows.RetryMatches,
}
MODELS = {
    "segments": segments.segment_phones,
    "categories": categories.classify_held_out,
    "load-forecast": load_forecast.forecast_held_out,
    "silence": silence.predict_held_out,
}
SCORERS = {
    "segments": segments.assign_phones,
    "categories": categories.classify,
    "silence": silence.predict_coming_weeks,
}
ARCHIVES = {
    "logs": (tables.log_lines, archive.restore_log),
    "landing-area": (tables.log_files, archive.restore_files),
    "reports": (tables.totals_lines, archive.restore_reports),
}
AGEING_ARCHIVE = "ageing-archive"
# Output subdirectories of the `fit` command.
FITTED, RESULTS = "fit", "results"


def _build_report_options(args: argparse.Namespace) -> reports.ReportOptions:
    return reports.ReportOptions(
        **{
            field.name: getattr(args, field.name)
            for field in fields(reports.ReportOptions)
        }
    )


def _read_flow_records(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.schema(tables.FLOW_RECORDS_SCHEMA).parquet(
        *storage.list_visible_paths(spark, source)
    )


def traffic_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate the logs at IN by phone into OUT, then sort the totals by descending traffic into OUT_sorted."""
    reports.traffic_report(spark, args.source, args.out, _build_report_options(args))


def sum_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate the logs at IN by phone into OUT."""
    reports.sum_report(spark, args.source, args.out, _build_report_options(args))


def sort_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sort the totals at IN by descending traffic into OUT_sort."""
    reports.sort_report(
        spark, args.source, args.out, strict=args.strict, single_file=args.single_file
    )


def merge_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sum several totals reports into OUT, sorted by descending traffic."""
    reports.merge_reports(
        spark, args.source, args.out, strict=args.strict, single_file=args.single_file
    )


def shard_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Range-partition the totals at IN by phone into equally sized shards in OUT."""
    reports.shard_report(
        sum_by_phone(read_totals(spark, args.source)), args.out, args.shards
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small log files at IN into a few large files in OUT."""
    files.compact_files(spark, args.source, args.out)


def listing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a listing of every line in the files at IN to OUT, ordered by file name and byte offset."""
    files.write_listing(landing.read_located_lines(spark, args.source), args.out)


def inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit the log files at IN, and write the results to OUT as Parquet."""
    read, audit = INSPECTIONS[args.name]
    storage.publish_table(audit(read(spark, args.source)), args.out)


def age(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the new log files at IN into the tiered archive at OUT, and repack older days."""
    cutoff = args.before and datetime.combine(args.before, time(), timezone.utc)
    TieredArchive(spark, args.out).apply(
        args.source, day_from_path() if args.dated_folders else None, before=cutoff
    )


def statements(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build each phone's itemized monthly statement from the Parquet flow records at IN, and write it to OUT."""
    exports.write_statements(
        _read_flow_records(spark, args.source), args.out, args.allowance
    )


def pseudonymise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the Parquet flow records at IN to OUT, masking phones, exact times, and rare sites or access points."""
    secret = args.secret_file.read_bytes().rstrip(b"\r\n")
    exports.write_pseudonymised(
        _read_flow_records(spark, args.source), args.out, secret, args.min_phones
    )


def open_totals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize the lifetime totals at OUT from the legacy text reports at IN."""
    LifetimeTotals(spark, args.out).open(read_lines(spark, args.source))


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the Parquet batch at IN to the stored table at OUT."""
    table_spec = STORED_TABLES[args.name]
    batch = spark.read.schema(table_spec.batch_schema).parquet(
        *storage.list_visible_paths(spark, args.source)
    )
    match table := table_spec.keeper(spark, args.out):
        case TypedLog():
            log.info("%s", table.load(batch))
        case LifetimeTotals():
            log.info("merged days: %s", table.merge_days(batch))
        case DailyReports():
            log.info("redone days: %s", table.apply_files(args.source))
        case _:
            table.apply(batch)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch the folder IN and keep the tables at OUT current. Files are Parquet, or text for phone-totals."""
    job = STREAMS[args.name](spark, args.out)
    if isinstance(job, logs.PhoneTotals):
        stream_df = watch_lines(spark, args.source, args.batch_bytes)
    else:
        schema = (
            tables.LOG_LINES_SCHEMA
            if isinstance(job, logs.PrefixRouter)
            else tables.FLOW_RECORDS_SCHEMA
        )
        stream_df = watch_table(spark, args.source, schema, args.batch_bytes)
    job.start(stream_df, args.every).awaitTermination()
    if args.close and isinstance(job, StreamJob):
        job.close()


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a snapshot of the stored table or stream result at IN to OUT as plain Parquet."""
    if not storage.exists(spark, args.source):
        raise FileNotFoundError(f"nothing is stored at {args.source}")
    if args.name in STREAMS:
        df = STREAMS[args.name](spark, args.source).result()
    elif args.name == AGEING_ARCHIVE:
        df = TieredArchive(spark, args.source).totals()
    else:
        table_spec = STORED_TABLES[args.name]
        df = table_spec.read(table_spec.keeper(spark, args.source))
    storage.publish_table(df, args.out)


def fit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model to the Parquet flow records at IN. Save it with its metrics to OUT/fit, and output to OUT/results."""
    with storage.publishing(spark, args.out) as staging_dir:
        results = MODELS[args.name](
            _read_flow_records(spark, args.source), f"{staging_dir}/{FITTED}"
        )
        storage.write_parquet(results, f"{staging_dir}/{RESULTS}")


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a fitted model to the Parquet flow records at IN, and write its output to OUT."""
    storage.publish_table(
        SCORERS[args.name](
            _read_flow_records(spark, args.source), f"{args.model}/{FITTED}"
        ),
        args.out,
    )


def forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast each gateway's hourly record count for the week following the Parquet flow records at IN."""
    storage.publish_table(
        load_forecast.forecast_coming_week(_read_flow_records(spark, args.source)),
        args.out,
    )


def restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore an archive table at IN to files in OUT, so file-based jobs can run on historical data."""
    read, write = ARCHIVES[args.name]
    with storage.publishing(spark, args.out) as staging_dir:
        write(read(spark, args.source), staging_dir)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over the archive tables at IN, and write its result to OUT as Parquet."""
    storage.publish_table(catalog()[args.name](spark, args.source), args.out)


def retired(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the directory paths that the stored table or stream at IN no longer uses to the text file OUT."""
    storage.write_text_file(
        spark,
        args.out,
        "".join(f"{path}\n" for path in Store(spark, args.source).retired_folders()),
    )


def describe(name: str | None) -> str:
    """List the named queries, or show the documentation for one."""
    queries = catalog()
    if name:
        return f"{getdoc(queries[name])}\n\n{getdoc(getmodule(queries[name]))}"
    width = max(map(len, queries))
    return "\n".join(
        f"{name:{width}}  {getdoc(function).splitlines()[0]}"
        for name, function in queries.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cellmeter", description=__doc__)
    commands = parser.add_subparsers(required=True, dest="command", metavar="COMMAND")

    def add(
        run: Callable,
        flags: Iterable[str] = (),
        names: Iterable[str] = (),
        source_nargs: str | None = None,
    ):
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        if names:
            command.add_argument(
                "name", metavar="NAME", choices=list(names), help="one of: %(choices)s"
            )
        command.add_argument("source", metavar="IN", nargs=source_nargs)
        command.add_argument("out", metavar="OUT")
        for flag in flags:
            command.add_argument(
                "--" + flag.replace("_", "-"), action="store_true", help=FLAGS[flag]
            )
        return command

    add(traffic_report, FLAGS)
    add(sum_report, FLAGS)
    add(sort_report, ["strict", "single_file"])
    add(merge_reports, ["strict", "single_file"], source_nargs="+")
    add(shard_report).add_argument(
        "--shards", type=int, default=reports.SHARDS, help="default: %(default)s"
    )
    add(compact)
    add(listing)
    add(inspect, names=INSPECTIONS)
    age_cmd = add(age)
    age_cmd.add_argument(
        "--before",
        type=date.fromisoformat,
        metavar="DATE",
        help="leave files from this UTC day on",
    )
    age_cmd.add_argument(
        "--dated-folders",
        action="store_true",
        help="take days from folder names, not file times",
    )
    add(statements).add_argument(
        "--allowance",
        type=int,
        default=exports.ALLOWANCE,
        help="default: %(default)s bytes",
    )
    pseudonymise_cmd = add(pseudonymise)
    pseudonymise_cmd.add_argument(
        "--secret-file",
        type=Path,
        required=True,
        help="equal secrets give equal pseudonyms",
    )
    pseudonymise_cmd.add_argument(
        "--min-phones",
        type=int,
        default=exports.MIN_PHONES,
        help="default: %(default)s",
    )
    add(open_totals)
    add(update, names=STORED_TABLES)
    stream_cmd = add(stream, names=STREAMS)
    mode_group = stream_cmd.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--close",
        action="store_true",
        help="the feed has ended: also publish what is held back",
    )
    mode_group.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, e.g. "1 hour", instead of stopping',
    )
    stream_cmd.add_argument(
        "--batch-bytes",
        type=int,
        metavar="N",
        help="work off a backlog in batches of this size",
    )
    add(export, names=[*STORED_TABLES, *STREAMS, AGEING_ARCHIVE])
    add(retired)
    add(fit, names=MODELS)
    add(score, names=SCORERS).add_argument(
        "--model", required=True, help="the OUT of the fit command"
    )
    add(forecast)
    add(restore, names=ARCHIVES)
    add(query, names=catalog())
    describe_cmd = commands.add_parser(
        "describe", help=describe.__doc__, description=describe.__doc__
    )
    describe_cmd.add_argument(
        "name", metavar="NAME", nargs="?", choices=list(catalog())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    try:
        args = _build_parser().parse_args(argv)
    except SystemExit as exc:
        return WRONG_ARGUMENTS if exc.code else SUCCESS
    if args.command == "describe":
        print(describe(args.name))
        return SUCCESS
    logging.basicConfig(stream=sys.stderr, format="%(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(f"cellmeter {args.command}"), args)
    except Exception:
        log.exception("the job failed")
        return FAILURE
    log.info("the job succeeded")
    return SUCCESS

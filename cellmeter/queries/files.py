"""Queries over the landing area of small log files.

The codec is inferred from the file extension. Files that are hidden, missing or cannot be fully
decompressed produce no lines. LF, CR and CRLF are line terminators, and invalid UTF-8 becomes U+FFFD.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.analytics import files as analytics
from cellmeter.functions.times import DAY, time_slot
from cellmeter.plans import files as plans
from cellmeter.plans.ageing import TieredArchive, day_from_path
from cellmeter.queries import restored
from cellmeter.sources import archive, landing, tables
from cellmeter.sources.replay import split_daily_batches
from cellmeter.storage import scratch_path


def _read_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.log_files(spark, data_dir).drop("folder")


def _unpack_landing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.unpack_landing_area(
        spark,
        restored.restore_landing_folder(spark, data_dir),
        scratch_path(spark, "lines"),
    )


def _read_located_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.located_lines(
        landing.unpack_blocks(_read_archived_files(spark, data_dir), with_offsets=True)
    )


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing area into one table of lines, recording corrupt files separately.

    One row per `line`, including blank lines, with its `file_id`. A byte-order mark at the start of a file
    is stripped.
    """
    return _unpack_landing_area(spark, data_dir).select(archive.archived_id(), "line")


def scan_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing area, packing small files into a few tasks identified by `scan_task`.

    Returns the same rows as `scan_lines`. Each task reads up to 256 MiB of files, or less if that would
    leave cores idle.
    """
    return _unpack_landing_area(spark, data_dir).select(
        "scan_task", archive.archived_id(), "line"
    )


def scan_compressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain and compressed files together, tagging each line with its source file's codec.

    Returns the same rows as `scan_lines`, with a `codec` of "plain", "gzip", "bzip2" or "deflate".
    """
    return landing.lines(
        landing.unpack_blocks(_read_archived_files(spark, data_dir))
    ).select("file_id", "codec", "line")


def scan_located_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every line in the landing area with its file name and byte offset.

    This lets any metric be traced to its source. One row per `file_id` and `byte_offset`, the position of
    the `line` in the decompressed file. `file_name` excludes the codec extension, and `line_id` is the name
    and offset joined by a hyphen. Byte-order marks are preserved.
    """
    lines = landing.read_located_lines(
        spark, restored.restore_landing_folder(spark, data_dir)
    )
    lines_with_ids = landing.with_line_ids(lines, archive.archived_name())
    return lines_with_ids.select(
        archive.archived_id(), "file_name", "byte_offset", "line_id", "line"
    )


def sort_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all files into one listing sorted by file name and byte offset.

    One row per line read back from the listing, with its position in `line_pos`. Files with the same
    `file_name` are interleaved, and ties on offset are broken by `file_id`.
    """
    listing = plans.write_listing(
        _read_located_lines(spark, data_dir), scratch_path(spark, "listing"), "file_id"
    )
    lines = plans.read_listing(spark, listing, with_text=False)
    return lines.select(
        "line_pos",
        lines.file_key.cast("long").alias("file_id"),
        "file_name",
        "byte_offset",
    )


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing area into a few large uncompressed files, preserving every line.

    Downstream jobs then open a few files instead of millions. Every output file except the last is 128 to
    256 MiB, and a manifest lists each source file as included or skipped. One row per `line` read back,
    with the `output_no` of its output file.
    """
    output_path = plans.compact_files(
        spark,
        restored.restore_landing_folder(spark, data_dir),
        scratch_path(spark, "compacted"),
    )
    return plans.read_compacted(spark, output_path)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file with its codec, status, sizes and line count.

    One row per `file_id`. `file_state` is "hidden", "missing", "empty", "damaged" or "ok". `stored_bytes`
    is the size in storage. `plain_bytes` and `line_count` describe the decompressed content, and are null
    if it is not read.
    """
    return analytics.file_inventory(_read_archived_files(spark, data_dir), "file_id")


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files that would cause traffic to be double-counted.

    Files are duplicates if their decompressed content is identical and non-empty, regardless of name or
    codec. One row per file in a group of `group_size` duplicates, each of size `plain_bytes`. `original_id`
    is the group's oldest file, with ties broken by lowest ID.
    """
    return analytics.duplicate_files(_read_archived_files(spark, data_dir), "file_id")


def rejected_lines_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the file and byte offset of every line that the reports reject.

    One row per rejected line, with offsets as in `scan_located_lines`. `reason` is "short", "bad_up" or
    "bad_down", whichever applies first.
    """
    return analytics.rejected_lines(_read_located_lines(spark, data_dir), "file_id")


def top_phone_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three highest-traffic source lines for each of the top 100 phones, to resolve disputes.

    One row per `phone_rank` and `line_rank`, with the phone's `total_flow`, and the `line_flow`,
    `file_id` and `byte_offset` of the line. Ties are broken by ascending phone, file and offset.
    """
    return analytics.top_phone_evidence(_read_located_lines(spark, data_dir), "file_id")


def age_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a tiered archive of the landing area in which older days use less storage.

    Files are loaded in batches of days, skipping hidden folders. One row per phone and `tier`: "fast" for the
    last week, "dense" for the preceding three weeks, and "totals" for older data, which keeps only aggregates.
    """
    files = tables.log_files(spark, data_dir)
    (today,) = files.agg(F.max(time_slot("modified_at", DAY))).first()
    batches = split_daily_batches(
        files.filter(~F.col("folder").rlike(r"(?:\A|/)[_.]")), by="modified_at"
    )
    tiered_archive = TieredArchive(spark, scratch_path(spark, "archive"))
    for batch in batches:
        source_path = archive.restore_files(
            batch, scratch_path(spark, "landing"), by_day=True
        )
        tiered_archive.apply(
            source_path, day_from_path(), today if batch is batches[-1] else None
        )
    return tiered_archive.totals()

"""Jobs that rewrite a landing area as a table, a single sorted listing, or a few compacted files."""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.errors import ReconciliationError
from cellmeter.functions.measures import int_div, sum_or_zero
from cellmeter.functions.text import (
    TAB,
    escape_byte_order_mark,
    escape_field,
    is_first_row_in_partition,
    unescape_field,
)
from cellmeter.session import JOB_SETTINGS, MIB, settings
from cellmeter.sinks.reports import write_ordered_lines
from cellmeter.sources import landing
from cellmeter.sources.listing import list_files
from cellmeter.sources.text import read_numbered_lines

MAX_COMPACTED_BYTES = 256 * MIB
MANIFEST = "_index/manifest"
DAMAGED_FILES = "_index/damaged_files"


def unpack_landing_area(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Load the files at `source` into a table in a single scan, record the corrupt ones, and return the lines.

    Small files are packed into tasks of up to 256 MiB. Each `line` includes its `file_path` and `scan_task`.
    """
    with settings(spark, JOB_SETTINGS), storage.publishing(spark, out) as staging_dir:
        rows = landing.read_lines_outer(spark, source).withColumn(
            "scan_task", F.spark_partition_id()
        )
        damaged = storage.save(rows, staging_dir).filter(
            F.col("file_state") == "damaged"
        )
        storage.write_parquet(
            damaged.select("file_path"), f"{staging_dir}/{DAMAGED_FILES}"
        )
    return (
        spark.read.schema(rows.schema)
        .parquet(out)
        .filter(F.col("file_state") == "ok")
        .drop("file_state")
    )


def write_listing(
    lines_with_offsets: DataFrame, out: str, file_key: str = "file_path"
) -> str:
    """Merge lines into one listing sorted by file name, byte offset and `file_key`. Returns `out`.

    Each output line contains those three values followed by the original text, tab-separated.
    """
    spark = lines_with_offsets.sparkSession
    sort_keys = ["file_name", "byte_offset", file_key]
    with settings(spark, JOB_SETTINGS), storage.publishing(spark, out) as staging_dir:
        # Sorting scans its input twice, so materialize it to decompress the files only once.
        lines = storage.materialize(lines_with_offsets.select(*sort_keys, "line"))
        write_ordered_lines(
            lines,
            staging_dir,
            [escape_field(F.col("file_name")), *sort_keys[1:], "line"],
            sort_keys,
        )
    return out


def read_listing(spark: SparkSession, path: str, with_text: bool = True) -> DataFrame:
    """Read a listing as `line_pos`, `file_name`, `byte_offset`, `file_key` (a string) and optionally `line`."""
    fields = F.split("line", TAB, 4)
    listing = read_numbered_lines(spark, path, fields=None if with_text else 3).select(
        "line_pos",
        unescape_field(fields[0]).alias("file_name"),
        fields[1].cast("long").alias("byte_offset"),
        fields[2].alias("file_key"),
        F.get(fields, 3).alias("line"),
    )
    return listing if with_text else listing.drop("line")


def _with_task_offsets(df: DataFrame) -> DataFrame:
    """Add each line's `task`, `size` (including LF) and byte offset within the task (`before`), without a shuffle."""

    def append_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in filter(len, batches):
            end_offsets = pc.cumulative_sum(batch["size"], offset)
            offset = end_offsets[-1].as_py()
            yield batch.append_column("before", pc.subtract(end_offsets, batch["size"]))

    with_size = df.withColumn(
        "size", F.zeroifnull(F.octet_length("line") + 1).cast("long")
    )
    with_offsets = with_size.mapInArrow(
        append_offsets, with_size.withColumn("before", F.col("size")).schema
    )
    return with_offsets.withColumn("task", F.spark_partition_id())


def _dealt_to_outputs(lines: DataFrame, target_bytes: int) -> DataFrame:
    """Repartition lines into ranges of `target_bytes`, based on each line's global start offset across tasks."""
    sizes = sorted(lines.groupBy("task").agg(F.sum("size")).collect()) or [(0, 1)]
    *starts, total_bytes = accumulate((size for _, size in sizes), initial=0)
    # Safe to hold on the driver: one row per task is less than Spark's own per-task metadata.
    offsets = lines.sparkSession.createDataFrame(
        pa.table({"task": [task for task, _ in sizes], "start": starts})
    )
    output_no = (
        int_div(F.col("start") + F.col("before"), target_bytes)
        .cast("int")
        .alias("output_no")
    )
    assigned = lines.join(F.broadcast(offsets), "task").select("line", output_no)
    return assigned.repartitionById((total_bytes - 1) // target_bytes + 1, "output_no")


def _manifest(rows: DataFrame, source_files: DataFrame) -> DataFrame:
    counts = rows.groupBy("file_path", "file_state").agg(
        F.count("line").alias("line_count")
    )
    # Force a sort-merge join: with one row per file, the counts can be too large to broadcast.
    files = source_files.join(counts.hint("merge"), "file_path", "left").select(
        "file_path",
        "stored_bytes",
        F.coalesce("listed_state", "file_state").alias("file_state"),
        "line_count",
    )
    return files.fillna({"file_state": "ok", "line_count": 0}).withColumn(
        "taken", F.col("file_state") == "ok"
    )


def _check_compacted(manifest: DataFrame, folder: str, max_bytes: int) -> None:
    expected_lines = manifest.agg(sum_or_zero("line_count")).first()[0]
    outputs = manifest.sparkSession.read.text(folder).select(
        "_metadata.file_name", "_metadata.file_size"
    )
    written_lines, oversized_count, undersized_count = (
        outputs.groupBy("file_name", "file_size")
        .count()
        .agg(
            sum_or_zero("count"),
            F.count_if(F.col("file_size") > max_bytes),
            F.count_if(F.col("file_size") < max_bytes // 2),
        )
        .first()
    )
    if written_lines != expected_lines:
        raise ReconciliationError(
            f"read {expected_lines} lines but wrote {written_lines}"
        )
    if oversized_count or undersized_count > 1:
        raise ReconciliationError(
            f"the lines do not fit files of {max_bytes // 2} to {max_bytes} bytes"
        )


def compact_files(
    spark: SparkSession, source: str, out: str, max_bytes: int = MAX_COMPACTED_BYTES
) -> str:
    """Compact the readable files at `source` into uncompressed files of up to `max_bytes`. Returns `out`.

    Only the last file can be under half that size: the target size is three quarters of it, give or
    take one line. `MANIFEST` records whether each source file was included or skipped. Nothing is
    published unless the output line count matches that of the included files.
    """
    with settings(spark, JOB_SETTINGS), storage.publishing(spark, out) as staging_dir:
        files = list_files(spark, source, with_hidden=True)
        rows = storage.materialize(
            _with_task_offsets(
                landing.read_listed_lines_outer(landing.filter_readable_files(files))
            )
        )
        outputs = _dealt_to_outputs(
            rows.filter(F.col("file_state") == "ok"), max_bytes * 3 // 4
        )
        text = F.when(
            is_first_row_in_partition(), escape_byte_order_mark(F.col("line"))
        ).otherwise(F.col("line"))
        outputs.select(text).write.options(**storage.NO_SUCCESS_MARKER_OPTIONS).text(
            staging_dir
        )
        manifest = storage.save(_manifest(rows, files), f"{staging_dir}/{MANIFEST}")
        _check_compacted(manifest, staging_dir, max_bytes)
    return out


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read compacted files back as `output_no` and `line`."""
    output_no = F.split_part("_metadata.file_name", F.lit("-"), F.lit(2)).cast("int")
    return spark.read.text(path).select(
        output_no.alias("output_no"), F.col("value").alias("line")
    )

"""Restore archive tables to files, so that file-based jobs can run on historical data."""

import posixpath
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.functions.text import (
    BYTE_ORDER_MARK,
    escape_byte_order_mark,
    safe_folder_name,
    unescape_field,
)
from cellmeter.functions.times import utc_day
from cellmeter.sources.landing import SPARK_ONLY_SUFFIX
from cellmeter.sources.listing import HIDDEN_NAME
from cellmeter.task_files import resolve_file_system, writing_whole

# Longer encoded names are split across subfolders, since file systems limit the length of a path component.
_MAX_NAME_LENGTH = 200
_CONTINUATION_MARKER = "/+"


def restore_log(log_lines: DataFrame, folder: str) -> str:
    """Write log lines as text files. Null lines are written as empty lines."""
    log_lines.select("line").write.options(**storage.NO_SUCCESS_MARKER_OPTIONS).text(
        folder
    )
    return folder


def restore_reports(totals_lines: DataFrame, folder: str) -> str:
    """Write report lines as text files, partitioned by month. Null lines are written as empty lines."""
    # Any line could be first in a file, where readers strip a BOM, so the rare BOM-prefixed line gets its own file.
    has_bom = F.col("line").startswith(BYTE_ORDER_MARK)
    totals_lines.select(
        "report_month",
        F.when(has_bom, F.col("report_line_id").cast("string"))
        .otherwise("main")
        .alias("lines"),
        escape_byte_order_mark(F.col("line")).alias("line"),
    ).write.options(**storage.NO_SUCCESS_MARKER_OPTIONS).partitionBy(
        "report_month", "lines"
    ).text(
        folder
    )
    return folder


def _encode_name(name: Column) -> Column:
    """URL-encode a file name, escaping anything that file systems or file listings treat specially."""
    encoded = F.replace(F.url_encode(name), F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("._"), F.lit(".%5F"))
    encoded = F.regexp_replace(encoded, SPARK_ONLY_SUFFIX, "%2E")
    return F.regexp_replace(
        encoded, rf"(?=(?:.{{{_MAX_NAME_LENGTH}}})+\z)", _CONTINUATION_MARKER
    )


def restore_files(log_files: DataFrame, folder: str, by_day: bool = False) -> str:
    """Write every archived file byte for byte, from the executors, as `in-FOLDER/ID@NAME`.

    The ID prevents name collisions. Files keep their compression, and hidden files stay hidden.
    Each file gets its final name only once fully written, so task retries are safe.
    Modification times are not preserved, so `by_day` groups files into folders by the UTC date of `modified_at`.
    """
    spark = log_files.sparkSession
    storage.require_absent(spark, folder)
    storage.make_folder(spark, folder)
    root_uri = storage.to_uri(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_file_system(root_uri)
        make_folder = cache(file_system.create_dir)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["file_bytes"]):
                make_folder(posixpath.dirname(f"{root}/{path}"))
                with writing_whole(file_system, f"{root}/{path}") as stream:
                    stream.write(content.as_buffer())
            yield pa.record_batch({"files": [len(batch)]})

    relative_path = F.format_string(
        "in-%s/%s%s@%s",
        safe_folder_name(F.col("folder")),
        F.regexp_extract("file_name", HIDDEN_NAME, 0),
        "file_id",
        _encode_name(F.col("file_name")),
    )
    if by_day:
        relative_path = F.concat_ws("/", utc_day("modified_at"), relative_path)
    files_df = log_files.filter(F.col("file_bytes").isNotNull()).select(
        relative_path.alias("path"), "file_bytes"
    )
    files_df.mapInArrow(write_partition, "files long").write.format("noop").mode(
        "append"
    ).save()
    return folder


def archived_id() -> Column:
    """Extract `file_id` from the `file_path` of a file written by `restore_files`."""
    return (
        F.substring_index(F.split_part("file_path", F.lit("@"), F.lit(-2)), "/", -1)
        .cast("long")
        .alias("file_id")
    )


def archived_name() -> Column:
    """Decode the original file name from the `file_path` of a file written by `restore_files`."""
    encoded_name = F.replace(
        F.substring_index("file_path", "@", -1), F.lit(_CONTINUATION_MARKER)
    )
    return F.url_decode(unescape_field(encoded_name))

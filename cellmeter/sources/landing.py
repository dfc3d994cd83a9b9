"""Read landing areas with large numbers of plain or compressed log files, some of which may be corrupt.

Files are listed on the executors. Spark's reader handles large plain files, which it splits, and small ones if
there are few. Otherwise, small files and compressed files of any size are streamed by Python tasks, which emit
no lines from a corrupt file. Archive table rows (`file_name` and `file_bytes`) are streamed the same way.
The Python tasks return blocks of complete lines, leaving all per-line processing to the JVM.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cellmeter.functions.text import strip_byte_order_mark
from cellmeter.session import MIB
from cellmeter.sources import unpack
from cellmeter.sources.listing import (
    HIDDEN_NAME,
    repartition_by_size,
    list_files,
    file_name_from_uri,
)
from cellmeter.sources.text import (
    MARK_BYTES,
    as_lines,
    read_offset_lines,
    scan_listed_text,
)

# Compression codec for each file name suffix.
CODECS = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate"}
CODEC_SUFFIX = "(?:" + "|".join(map(re.escape, CODECS)) + r")\z"
# Matches the dot of a codec suffix that only Spark's reader recognizes. Any other file is plain text.
SPARK_ONLY_SUFFIX = (
    rf"(?!{CODEC_SUFFIX})\.(?=(?i:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z)"
)
# Files above this size are processed by multiple tasks. This affects performance only.
LARGE_FILE_BYTES = 4 * MIB
# Spark's reader indexes files on the driver, so above this count it gets only the large ones. Results are the same.
FEW_FILES_THRESHOLD = 200

_BLOCK_SCHEMA = pa.schema(
    {"file_state": pa.string(), "offsets": pa.list_(pa.int64()), "text": pa.string()}
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "file_state": pa.string(),
        "plain_bytes": pa.int64(),
        "line_count": pa.int64(),
        "digest": pa.binary(),
    }
)
_CONSUMED_COLUMNS = ("file_bytes", "task_path", "listed_state")


def filter_readable_files(files_df: DataFrame) -> DataFrame:
    """Filter a file listing to visible, non-empty files."""
    return files_df.where(F.col("listed_state").isNull()).drop("listed_state")


def read_files(spark: SparkSession, source: str) -> DataFrame:
    """List the visible, non-empty files under a path or glob, repartitioned by size for reading."""
    return repartition_by_size(filter_readable_files(list_files(spark, source)))


def read_all_files(spark: SparkSession, source: str) -> DataFrame:
    """Like `read_files`, but include hidden and empty files, for an inventory. Those files are not opened."""
    return repartition_by_size(list_files(spark, source, with_hidden=True))


def _codec() -> Column:
    matches = [
        F.when(F.col("file_name").endswith(suffix), codec)
        for suffix, codec in CODECS.items()
    ]
    return F.coalesce(*matches, F.lit("plain"))


def _with_file_metadata(files_df: DataFrame) -> DataFrame:
    """Add the metadata that can be derived from a file's name and size without opening it.

    Opening a stored file with a Spark-only codec fails the job, so the file is not misread as plain text.
    """
    if "stored_bytes" not in files_df.columns:
        files_df = files_df.withColumn(
            "stored_bytes", F.octet_length("file_bytes").cast("long")
        )
    listed_state = (
        F.when(F.col("file_name").rlike(HIDDEN_NAME), "hidden")
        .when(F.col("stored_bytes").isNull(), "missing")
        .when(F.col("stored_bytes") == 0, "empty")
    )
    if "listed_state" in files_df.columns:
        listed_state = F.coalesce("listed_state", listed_state)
    if "task_path" in files_df.columns:
        path = F.col("task_path")
        codec_error = F.raise_error(
            F.concat(F.lit("this job cannot unpack the codec of "), path)
        )
        is_unsupported = listed_state.isNull() & path.rlike(SPARK_ONLY_SUFFIX)
        files_df = files_df.withColumn(
            "task_path", F.when(is_unsupported, codec_error).otherwise(path)
        )
    return files_df.withColumns({"codec": _codec(), "listed_state": listed_state})


def _flat_map_files(
    files_df: DataFrame, rows_of: Callable[[dict], Iterable[dict]], added: pa.Schema
) -> DataFrame:
    input_cols = [
        name for name in files_df.columns if name in (*_CONSUMED_COLUMNS, "codec")
    ]
    passthrough_schema = files_df.drop(*_CONSUMED_COLUMNS).schema
    map_fn = partial(
        unpack.expand,
        rows_of=rows_of,
        inputs=input_cols,
        kept=passthrough_schema.names,
        added=added,
    )
    return files_df.mapInArrow(
        map_fn, StructType([*passthrough_schema, *from_arrow_schema(added)])
    )


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Return each file's `codec`, `file_state`, `stored_bytes`, `plain_bytes`, `line_count` and `digest`.

    The state is hidden, missing, empty, damaged or ok. The digest is the SHA-256 of the decompressed bytes.
    """
    return _flat_map_files(
        _with_file_metadata(files_df), unpack.file_summary, _SUMMARY_SCHEMA
    )


def unpack_blocks(files_df: DataFrame, with_offsets: bool = False) -> DataFrame:
    """Decompress files into blocks of about 1 MiB.

    `text` holds the lines joined by LF. `offsets` holds the byte offset of the first line, or of every line
    if `with_offsets` is set. A file with no lines produces one row, with null text and the reason in `file_state`.
    """
    return _flat_map_files(
        _with_file_metadata(files_df),
        partial(unpack.file_blocks, with_offsets=with_offsets),
        _BLOCK_SCHEMA,
    )


def explode_lines_outer(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks into one row per `line`, keeping a row with a null line for each file with no lines.

    A byte-order mark (BOM) at the start of a file is stripped.
    """
    text = F.when(
        F.get("offsets", 0) == 0, strip_byte_order_mark(F.col("text"))
    ).otherwise(F.col("text"))
    return blocks_df.withColumn("line", F.explode_outer(F.split(text, "\n"))).drop(
        "offsets", "text"
    )


def lines(blocks_df: DataFrame) -> DataFrame:
    """Like `explode_lines_outer`, but omit files with no lines."""
    return explode_lines_outer(blocks_df.where(F.col("file_state") == "ok")).drop(
        "file_state"
    )


def with_line_ids(df: DataFrame, stored_name: Column) -> DataFrame:
    """Add `file_name`, without the codec suffix, and `line_id`, formatted as `<file_name>-<byte_offset>`."""
    named_df = df.withColumn(
        "file_name", F.regexp_replace(stored_name, CODEC_SUFFIX, "")
    )
    return named_df.withColumn("line_id", F.concat_ws("-", "file_name", "byte_offset"))


def located_lines(blocks_df: DataFrame) -> DataFrame:
    """Explode blocks with offsets into one row per `line`, with its `byte_offset` and `line_id`.

    Offsets and IDs refer to the decompressed file, so they are codec-independent: the codec suffix is
    removed from `file_name`, and a BOM is kept in the first line.
    """
    exploded = F.inline(F.arrays_zip(F.col("offsets"), F.split("text", "\n"))).alias(
        "byte_offset", "line"
    )
    return with_line_ids(blocks_df.select("*", exploded), F.col("file_name")).drop(
        *_BLOCK_SCHEMA.names
    )


def _uses_spark_reader(files_df: DataFrame, large_bytes: int) -> Column:
    """Return a predicate that selects the listed plain files to read with Spark's reader."""
    path = F.col("file_path")
    size = F.col("stored_bytes")
    # Spark's reader returns no rows for a file containing only a BOM, although that counts as one line.
    is_plain = (
        ~path.rlike(CODEC_SUFFIX)
        & ~path.rlike(SPARK_ONLY_SUFFIX)
        & (size != MARK_BYTES)
    )
    return (
        is_plain
        if files_df.where(is_plain).count() <= FEW_FILES_THRESHOLD
        else is_plain & (size > large_bytes)
    )


def _read_streamed_blocks(
    files_df: DataFrame, with_offsets: bool, large_bytes: int
) -> DataFrame:
    """Stream files into blocks.

    Decompression is sequential, so blocks of large files are repartitioned to parallelize line processing.
    """
    is_large = F.col("stored_bytes") > large_bytes
    small_df, large_df = (
        unpack_blocks(repartition_by_size(files_df.where(cond)), with_offsets)
        for cond in (~is_large, is_large)
    )
    return small_df.unionByName(large_df.repartition("file_path", F.get("offsets", 0)))


def read_listed_lines_outer(
    files_df: DataFrame, large_bytes: int = LARGE_FILE_BYTES, also: Sequence[str] = ()
) -> DataFrame:
    """Like `read_lines_outer`, for the output of `filter_readable_files`. `also` lists file columns to include."""
    use_spark = _uses_spark_reader(files_df, large_bytes) | F.col("file_path").rlike(
        SPARK_ONLY_SUFFIX
    )
    lines_df = as_lines(scan_listed_text(files_df.where(use_spark))).withColumn(
        "file_state", F.lit("ok")
    )
    if also:
        lines_df = lines_df.join(
            F.broadcast(files_df.where(use_spark).select("file_path", *also)),
            "file_path",
            "left",
        )
    blocks_df = _read_streamed_blocks(files_df.where(~use_spark), False, large_bytes)
    return lines_df.unionByName(
        explode_lines_outer(blocks_df).select(*lines_df.columns)
    )


def read_lines_outer(
    spark: SparkSession, source: str, large_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read the files under a path or glob into `file_path`, `file_state` and `line`, as in `explode_lines_outer`."""
    return read_listed_lines_outer(
        filter_readable_files(list_files(spark, source)), large_bytes
    )


def read_located_lines(
    spark: SparkSession, source: str, large_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read the files under a path or glob into lines with offsets and IDs, as in `located_lines`, plus `file_path`."""
    files_df = filter_readable_files(list_files(spark, source))
    use_spark = _uses_spark_reader(files_df, large_bytes)
    lines_df = with_line_ids(
        read_offset_lines(files_df.where(use_spark)), file_name_from_uri("file_path")
    )
    blocks_df = _read_streamed_blocks(files_df.where(~use_spark), True, large_bytes)
    return lines_df.unionByName(located_lines(blocks_df).select(*lines_df.columns))

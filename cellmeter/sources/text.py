"""Read text files with Spark's built-in reader, keeping all processing in the JVM."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.errors import RejectedInputError
from cellmeter.functions.text import BYTE_ORDER_MARK, TAB
from cellmeter.operators.parsing import extract_totals
from cellmeter.operators.ranking import sliced_running_sums
from cellmeter.operators.totals import TOTALS_COLUMNS, with_total
from cellmeter.session import settings

MARK_BYTES = len(BYTE_ORDER_MARK.encode())
# Magic bytes at the start of a bzip2 file.
_BZIP2_MAGIC = b"BZh"
_MAX_OPEN_FILES = 32
# This charset maps every byte to one character, even in invalid UTF-8.
_SINGLE_BYTE_ENCODING = "ISO-8859-1"


def scan_text(spark: SparkSession, source: str | Sequence[str], **options) -> DataFrame:
    """Read the visible files under the given paths or globs with Spark's text source."""
    return spark.read.text(
        storage.list_visible_paths(spark, source), recursiveFileLookup=True, **options
    )


def scan_listed_text(files_df: DataFrame, **options) -> DataFrame:
    """Read the listed files with Spark's text source. Their `file_path` values are collected to the driver."""
    spark = files_df.sparkSession
    paths = [
        storage.literal_path(uri) for (uri,) in files_df.select("file_path").collect()
    ]
    # By default Spark launches one task per path when listing many paths.
    listing_tasks = str(spark.sparkContext.defaultParallelism)
    with settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
    ):
        return spark.read.text(paths, recursiveFileLookup=True, **options)


def _validate_bzip2_headers(text_df: DataFrame) -> None:
    """Reject `.bz2` files with an invalid header. Spark only scans for blocks, so it would silently read no lines."""
    paths = [unquote(uri) for uri in text_df.inputFiles() if uri.endswith(".bz2")]
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        headers = pool.map(
            lambda path: storage.read_first_bytes(
                text_df.sparkSession, path, len(_BZIP2_MAGIC)
            ),
            paths,
        )
        if invalid_paths := [
            path
            for path, header in zip(paths, headers)
            if header not in (b"", _BZIP2_MAGIC)
        ]:
            raise RejectedInputError(f"{invalid_paths[0]} is not a bzip2 archive")


def as_lines(text_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's text source to `file_path` and `line` columns."""
    return text_df.select(
        "_metadata.file_path", F.make_valid_utf8("value").alias("line")
    )


def read_lines(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Read files, folders (recursively) or globs as rows of `file_path` and `line`.

    The codec is inferred from the suffix. Small files share a task and large plain files are split.
    Lines end with LF, CR or CRLF. A leading byte-order mark (BOM) is stripped, invalid UTF-8 becomes
    U+FFFD, and names starting with `_` or `.` are skipped as hidden. A corrupt compressed file fails
    the read; `sources.landing` skips such files instead.
    """
    text_df = scan_text(spark, source)
    _validate_bzip2_headers(text_df)
    return as_lines(text_df)


def read_offset_lines(files_df: DataFrame) -> DataFrame:
    """Read the listed plain files as `file_path`, `byte_offset` and `line`.

    Spark splits and packs the files, with LF as the only separator so that the length of every line terminator
    is known. Offsets are running sums of line lengths, computed split by split. A BOM is kept in its line.
    """
    value, raw_line = F.col("value"), F.col("piece")
    latin1_text = F.concat(
        F.decode(value.cast("binary"), _SINGLE_BYTE_ENCODING), F.lit("\n")
    )
    raw_lines_df = scan_listed_text(files_df, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.explode(
            F.regexp_extract_all(latin1_text, F.lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0)
        ).alias("piece"),
    )
    indexed_df = raw_lines_df.withColumn("read_order", F.monotonically_increasing_id())
    offsets_df = sliced_running_sums(
        indexed_df,
        ["file_path"],
        F.col("file_block_start"),
        ["read_order"],
        end=F.length(raw_line),
    )
    # The reader silently strips a BOM. Detect it from the sizes, which otherwise differ only by a missing final LF.
    has_bom = F.col("file_size") > F.col("end_overall")
    offset = F.col("end") - F.length(raw_line)
    line = F.make_valid_utf8(
        F.encode(F.rtrim(raw_line, F.lit("\r\n")), _SINGLE_BYTE_ENCODING).cast("string")
    )
    return offsets_df.select(
        "file_path",
        F.when(has_bom & (offset > 0), offset + MARK_BYTES)
        .otherwise(offset)
        .alias("byte_offset"),
        F.when(has_bom & (offset == 0), F.concat(F.lit(BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line"),
    )


def read_totals(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Read the valid lines of totals reports, recomputing each total."""
    return with_total(extract_totals(read_lines(spark, source))).select(*TOTALS_COLUMNS)


def read_numbered_lines(
    spark: SparkSession, source: str | Sequence[str], fields: int | None = None
) -> DataFrame:
    """Read report files as rows of `folder` (its base name), `line` and `line_pos`.

    `line_pos` is the 1-based position across a folder's files in name order. Lines are numbered per
    file, so only the files' line counts go through the folder-level window. Set `fields` to keep just
    that many leading fields of each line and reduce the shuffle size.
    """
    text_df = scan_text(spark, source).select(
        F.col("value").alias("line"),
        F.substring_index("_metadata.file_path", "/", -2).alias("file"),
        "_metadata.file_block_start",
    )
    folder_window = Window.partitionBy("folder").orderBy("file")
    file_offsets_df = (
        text_df.groupBy("file")
        .agg(F.count("*").alias("lines"))
        .withColumn("folder", F.substring_index("file", "/", 1))
        .select(
            "file",
            "folder",
            (F.sum("lines").over(folder_window) - F.col("lines")).alias("lines_before"),
        )
    )
    file_window = Window.partitionBy("file").orderBy("file_block_start", "read_order")
    projected_line = F.substring_index("line", TAB, fields) if fields else F.col("line")
    numbered_df = (
        text_df.withColumns(
            {"line": projected_line, "read_order": F.monotonically_increasing_id()}
        )
        .withColumn("line_no", F.row_number().over(file_window))
        .join(file_offsets_df, "file")
    )
    return numbered_df.select(
        "folder", "line", (F.col("lines_before") + F.col("line_no")).alias("line_pos")
    )


def _section(folder: Column) -> Column:
    return F.substring_index(folder, "=", -1).alias("section")


def read_sections(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Like `read_totals`, for a report partitioned into `name=value` folders; `section` is the partition value."""
    folder = F.split_part("file_path", F.lit("/"), F.lit(-2))
    return with_total(extract_totals(read_lines(spark, source))).select(
        _section(folder), *TOTALS_COLUMNS
    )


def read_report(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Like `read_sections`, but also return each raw `line` and its `line_pos`."""
    totals_df = with_total(extract_totals(read_numbered_lines(spark, source)))
    return totals_df.select(
        _section(F.col("folder")), *TOTALS_COLUMNS, "line", "line_pos"
    )

"""Distributed file listing, built on the executors and never collected to the driver.

Spark's readers keep an entry for every file on the driver, which does not scale to millions of small files.
"""

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.functions.measures import int_div
from cellmeter.functions.text import unescape_field
from cellmeter.session import OPEN_COST_BYTES, MAX_PARTITION_BYTES
from cellmeter.task_files import resolve_file_system

HIDDEN_NAME = r"\A[_.]"

_HIDDEN_LEVEL = r"/[_.]|\._COPYING_(?:/|\Z)"
# Characters that Hadoop escapes in URIs. Escaping them keeps `file_path` consistent with Spark's readers.
_ESCAPED = r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]'
# An entry is a file or, if `stored_bytes` is null, a path that has not been expanded yet.
_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "task_path": pa.string(),
        "hidden": pa.bool_(),
        "stored_bytes": pa.int64(),
        "modified_ms": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000
# File sizes are summed in this many hash buckets. Only per-bucket aggregates are collected to the driver.
_NUM_BUCKETS = 256


def file_name_from_uri(uri_col: str) -> Column:
    """Extract the unescaped file name from a URI column."""
    return unescape_field(F.substring_index(uri_col, "/", -1))


def _resolve_roots(spark: SparkSession, source: str) -> DataFrame:
    """Resolve a path or glob to root entries. Fail fast if none is visible or PyArrow cannot access the storage."""
    matches = storage.expand_glob(spark, source)
    if not any(matches.values()):
        raise FileNotFoundError(f"no such file or folder: {source}")
    roots = [
        {
            "file_path": uri.replace(":///", ":/", 1),
            "task_path": target,
            "hidden": not visible,
        }
        for match, visible in matches.items()
        for uri, target in storage.resolve_locations(spark, match).items()
    ]
    for target in {
        root["task_path"].partition(":")[0]: root["task_path"] for root in roots
    }.values():
        resolve_file_system(target)
    return spark.createDataFrame(pa.Table.from_pylist(roots, _ENTRY_SCHEMA))


def _expand_folders(parents_df: DataFrame) -> DataFrame:
    """Replace each folder with its direct children. Files are kept, with their size and modification time added."""

    def build_row(parent: dict, subpath: str, entry: fs.FileInfo) -> dict:
        escaped = re.sub(
            _ESCAPED,
            lambda match: "".join(f"%{byte:02X}" for byte in match[0].encode()),
            subpath,
        )
        return {
            "file_path": parent["file_path"] + escaped,
            "task_path": parent["task_path"] + escaped,
            "hidden": parent["hidden"] or bool(re.search(_HIDDEN_LEVEL, subpath)),
            "stored_bytes": entry.size if entry.is_file else None,
            "modified_ms": entry.mtime_ns // 1_000_000 if entry.is_file else None,
        }

    def list_children(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for parent in (parent for batch in batches for parent in batch.to_pylist()):
            file_system, path = resolve_file_system(parent["task_path"])
            parent_info = file_system.get_file_info(path)
            for entry in (
                [parent_info]
                if parent_info.is_file
                else file_system.get_file_info(fs.FileSelector(path))
            ):
                if entry.type in (fs.FileType.File, fs.FileType.Directory):
                    rows.append(
                        build_row(
                            parent,
                            "" if parent_info.is_file else f"/{entry.base_name}",
                            entry,
                        )
                    )
                if len(rows) == _ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    partitioned_df = parents_df.repartition(
        parents_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    return partitioned_df.mapInArrow(list_children, parents_df.schema)


def list_files(
    spark: SparkSession, source: str, with_hidden: bool = False
) -> DataFrame:
    """List the files under a path or glob and materialize the snapshot to a scratch table.

    Each row has `file_path`, `file_name`, `modified_at`, `stored_bytes`, and the `task_path` that executors
    open. `listed_state` is hidden, empty, or null for a readable file. Folders are listed breadth-first,
    in parallel within each level. Hidden folders are traversed only if `with_hidden` is set.
    """
    is_included = F.lit(with_hidden) | ~F.col("hidden")
    is_folder = F.col("stored_bytes").isNull()
    parents_df = _resolve_roots(spark, source).filter(is_included)
    files_by_level = []
    while True:
        entries_df = _expand_folders(parents_df).filter(is_included)
        level_df, metrics = storage.materialize_with_metrics(
            entries_df, folders=F.count_if(is_folder)
        )
        files_by_level.append(level_df.filter(~is_folder))
        if not metrics["folders"]:
            break
        parents_df = level_df.filter(is_folder)
    name = file_name_from_uri("file_path")
    state = F.when(F.col("hidden") | name.rlike(HIDDEN_NAME), "hidden").when(
        F.col("stored_bytes") == 0, "empty"
    )
    return reduce(DataFrame.union, files_by_level).select(
        "file_path",
        name.alias("file_name"),
        F.timestamp_millis("modified_ms").alias("modified_at"),
        "stored_bytes",
        "task_path",
        state.alias("listed_state"),
    )


def repartition_by_size(
    files_df: DataFrame, target_bytes: int = MAX_PARTITION_BYTES
) -> DataFrame:
    """Pack listed files into partitions of up to `target_bytes`, or smaller if cores would otherwise be idle.

    Each file is assigned to the partition whose byte range contains its cumulative start offset. Only a file
    larger than half of `target_bytes` can push its partition over the target.
    """
    cost = F.col("stored_bytes") + OPEN_COST_BYTES
    bucket = F.pmod(F.xxhash64("file_path"), F.lit(_NUM_BUCKETS)).cast("int")
    bucket_stats = files_df.groupBy(bucket).agg(F.sum(cost), F.max(cost)).collect()
    if not bucket_stats:
        return files_df.limit(0)
    bucket_sizes = {i: size for i, size, _ in bucket_stats}
    max_cost = max(size for _, _, size in bucket_stats)
    *bucket_offsets, total_bytes = accumulate(
        (bucket_sizes.get(i, 0) for i in range(_NUM_BUCKETS)), initial=0
    )
    bytes_per_core = (
        total_bytes // files_df.sparkSession.sparkContext.defaultParallelism + 1
    )
    partition_bytes = min(
        max(bytes_per_core, OPEN_COST_BYTES),
        max(target_bytes - max_cost, target_bytes // 2),
    )
    running_window = (
        Window.partitionBy(bucket)
        .orderBy("file_path")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start_offset = (
        F.get(F.expr(f"array{tuple(bucket_offsets)}"), bucket)
        + F.sum(cost).over(running_window)
        - cost
    )
    assigned_df = files_df.withColumn(
        "_unit", int_div(start_offset, partition_bytes).cast("int")
    )
    return assigned_df.repartitionById(
        (total_bytes - 1) // partition_bytes + 1, "_unit"
    ).drop("_unit")

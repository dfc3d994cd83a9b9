"""Parquet tables that a job updates incrementally, with one atomic commit per batch.

A batch writes its changes to new folders, then commits a versioned manifest that lists the current
folders of all the job's tables along with the job's progress. Readers therefore never see a partial
batch, an aborted batch leaves the tables unchanged, and unaffected partitions are neither read nor
written. A store supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellmeter import storage
from cellmeter.functions.times import DAY, WEEK, time_slot
from cellmeter.session import cached, settings

PART = "part"
SINGLE_PARTITION = "all"
# A merge rewrites an existing folder only if it holds at most this multiple of the rows being merged.
MERGE_RATIO = 4
# Compact a partition's appended folders once this many accumulate, and likewise for each compacted tier.
GATHER_COUNT = 16
# Stored partition values depend on this, so it must not change for existing tables.
KEY_BUCKETS = 4
# File creation dominates the cost of small files, so use all cores when writing many partitions.
_MANY_SMALL_FILES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    schema: the columns, as a DDL string.
    partition: the partitioning expression, if any.
    regroup: rebalance rows before writing. When a batch touches many partitions, this writes one file
        per small partition while still splitting large ones across tasks.
    combine: for tables maintained by `Change.merge`, the aggregation that reduces rows to one per key.
        The result must not depend on how the rows are batched.
    """

    name: str
    schema: str
    partition: Callable[[], Column] | None = None
    regroup: bool = False
    combine: Callable[[DataFrame], DataFrame] | None = None

    def part(self) -> Column:
        """Return the expression for a row's partition value."""
        if self.partition is None:
            return F.lit(SINGLE_PARTITION)
        return F.coalesce(self.partition().cast("string"), F.lit("none"))

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df`."""
        return [part for (part,) in df.select(self.part()).distinct().collect()]

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the given table folders as stored, without applying `combine`."""
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        # By default Spark launches one task per folder when listing many folders.
        listing_tasks = str(spark.sparkContext.defaultParallelism)
        with settings(
            spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
        ):
            return spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )


def partition_by_value(column: str) -> Callable[[], Column]:
    """Partition a table by a low-cardinality column, such as a date."""
    return lambda: F.col(column)


def partition_by_week(timestamp_col: str) -> Callable[[], Column]:
    """Partition a table by seven-day intervals of a timestamp column."""
    return lambda: time_slot(timestamp_col, WEEK)


def key_bucket(*keys: str) -> Column:
    """Hash the key columns into one of `KEY_BUCKETS` buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_BUCKETS))


def day_and_bucket(timestamp_col: Column | str, *keys: str) -> Column:
    """Build a partition value from a timestamp's UTC day and a `key_bucket`, for tables that receive updates."""
    return F.concat_ws("_", time_slot(timestamp_col, DAY), key_bucket(*keys))


class Store:
    """The tables of one job, under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._version = 0

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:010d}.json"

    def _manifest(self) -> dict:
        """Read the latest manifest, whose `tables` entry maps table -> partition -> folder -> weight.

        The weight measures a folder's input: a row count for merges, and a batch count otherwise.
        """
        if not storage.exists(self.spark, self._manifest_path(self._version)):
            names = storage.list_entries(self.spark, f"{self.root}/manifests")
            if not names:
                return {"version": 0, "progress": {}, "tables": {}}
            self._version = int(names[-1].removesuffix(".json"))
        while storage.exists(self.spark, self._manifest_path(self._version + 1)):
            self._version += 1
        return json.loads(
            storage.read_text_file(self.spark, self._manifest_path(self._version))
        )

    @property
    def progress(self) -> dict:
        """The progress metadata committed with the job's batches."""
        return self._manifest()["progress"]

    def folders(
        self, table: Table, parts: Iterable[str] | None = None
    ) -> dict[str, list[str]]:
        """Return the current folders of each partition, optionally limited to `parts`."""
        partitions = self._manifest()["tables"].get(table.name, {})
        selected = (
            partitions.keys() if parts is None else partitions.keys() & set(parts)
        )
        return {
            part: [f"{self.root}/{folder}" for folder in partitions[part]]
            for part in sorted(selected)
        }

    def read(
        self,
        table: Table,
        parts: Iterable[str] | None = None,
        *,
        without: Iterable[str] = (),
    ) -> DataFrame:
        """Read the table as of the last commit. `parts` selects partitions and `without` excludes them."""
        path_groups = [
            paths
            for part, paths in self.folders(table, parts).items()
            if part not in without
        ]
        df = table.read(self.spark, [path for paths in path_groups for path in paths])
        has_unmerged_rows = table.combine and any(
            len(paths) > 1 for paths in path_groups
        )
        return table.combine(df) if has_unmerged_rows else df

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Stage the writes of one batch, and commit them atomically if the block succeeds."""
        manifest = self._manifest()
        with ExitStack() as caches:
            yield Change(self, manifest["tables"], manifest["progress"], caches)
        manifest["version"] += 1
        temp_path = f"{self.root}/_manifest-{uuid.uuid4().hex}"
        storage.write_text_file(self.spark, temp_path, json.dumps(manifest))
        storage.rename(self.spark, temp_path, self._manifest_path(manifest["version"]))

    def compact(self, table: Table, max_folders: int = 1) -> None:
        """Compact each Parquet partition with more than `max_folders` folders into one, to speed up reads."""
        with self.change() as change:
            change.gather(
                table,
                lambda folders: list(folders) if len(folders) > max_folders else [],
            )

    def retired_folders(self) -> list[str]:
        """List the data folders that the current manifest does not reference.

        The store never deletes data, since a reader may still be using an older snapshot. Pass this list to
        a retention job while the writer is idle. That job may also remove all but the latest manifest.
        """
        tables = self._manifest()["tables"].values()
        if not tables:
            return []
        in_use = {
            folder.split("/")[1]
            for parts in tables
            for folders in parts.values()
            for folder in folders
        }
        folder_names = storage.list_entries(self.spark, f"{self.root}/data")
        return [
            f"{self.root}/data/{name}" for name in folder_names if name not in in_use
        ]


def _select_folders_to_compact(folders: Mapping[str, int]) -> list[str]:
    """Select the folders whose weight is shared by at least `GATHER_COUNT` folders."""
    counts = Counter(folders.values())
    return [
        folder for folder, weight in folders.items() if counts[weight] >= GATHER_COUNT
    ]


class Change:
    """The uncommitted writes of one batch. Entries added to `progress` are committed with them.

    Until the commit, `Store.read` returns the previous snapshot, even to the writing job.
    """

    def __init__(self, store: Store, tables: dict, progress: dict, caches: ExitStack):
        self.store = store
        self.progress = progress
        self._tables = tables
        self._caches = caches

    def hold(self, df: DataFrame) -> DataFrame:
        """Cache `df` until the batch ends."""
        return self._caches.enter_context(cached(df))

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return its rows, read back from the written files."""
        return self.replace(table, df, parts=())

    def replace(
        self,
        table: Table,
        df: DataFrame,
        parts: Iterable[str] = (SINGLE_PARTITION,),
        grouped: bool = False,
    ) -> DataFrame:
        """Like `append`, but first drop the given partitions (by default, all of an unpartitioned table).

        If `grouped` is set, `df` must already be shuffled by its `PART` column and is written without rebalancing.
        """
        self._drop(table, parts)
        path = self._write(table, df, grouped=grouped)
        self.gather(table, _select_folders_to_compact)
        return table.read(self.store.spark, [path])

    def replace_files(
        self, table: Table, write: Callable[[str], None], parts: Iterable[str]
    ) -> None:
        """Like `replace`, for other formats: `write` populates a new folder with `part=VALUE` subfolders."""
        self._drop(table, parts)
        self._add_folder(table, write)

    def merge(self, table: Table, df: DataFrame) -> list[str]:
        """Upsert `df`, which has one row per key, using `table.combine`. Return the affected partitions.

        To limit write amplification from small batches, the newest folders are merged in only while each
        is at most `MERGE_RATIO` times the size of the rows accumulated so far. The result goes to its own
        folder, which `Store.read` merges on read until enough data accumulates to rewrite the older ones.
        `df` is evaluated twice, so cache it with `hold`.
        """
        weights = dict(df.groupBy(table.part()).count().collect())
        folders_to_merge = []
        for part in weights:
            folders = self._parts(table).get(part, {})
            for folder in reversed(list(folders)):
                if folders[folder] > MERGE_RATIO * weights[part]:
                    break
                weights[part] += folders.pop(folder)
                folders_to_merge.append(folder)
        existing_df = self._read(table, folders_to_merge)
        df = existing_df.unionByName(df.select(*existing_df.columns))
        if weights:
            self._write(table, table.combine(df) if folders_to_merge else df, weights)
        return list(weights)

    def gather(
        self, table: Table, select_folders: Callable[[Mapping[str, int]], list[str]]
    ) -> None:
        """In each partition, compact into one the folders that `select_folders` returns given their weights."""
        weights, folders_to_compact = Counter(), []
        for part, folders in self._parts(table).items():
            for folder in select_folders(folders):
                weights[part] += folders.pop(folder)
                folders_to_compact.append(folder)
        if folders_to_compact:
            df = self._read(table, folders_to_compact)
            self._write(table, table.combine(df) if table.combine else df, weights)

    def _parts(self, table: Table) -> dict[str, dict[str, int]]:
        return self._tables.setdefault(table.name, {})

    def _drop(self, table: Table, parts: Iterable[str]) -> None:
        for part in parts:
            self._parts(table).pop(part, None)

    def _read(self, table: Table, folders: Iterable[str]) -> DataFrame:
        return table.read(
            self.store.spark, [f"{self.store.root}/{folder}" for folder in folders]
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        weights: Mapping[str, int] | None = None,
        grouped: bool = False,
    ) -> str:
        columns = StructType.fromDDL(table.schema).names
        if table.partition is None:
            return self._add_folder(
                table, partial(storage.write_parquet, df.select(*columns)), weights
            )
        output_df = df.select(*columns, PART if grouped else table.part().alias(PART))
        if table.regroup and not grouped:
            output_df = output_df.hint("rebalance", PART)
        with settings(df.sparkSession, _MANY_SMALL_FILES if table.regroup else {}):
            return self._add_folder(
                table,
                partial(storage.write_parquet, output_df, split_by=[PART]),
                weights,
            )

    def _add_folder(
        self,
        table: Table,
        write: Callable[[str], None],
        weights: Mapping[str, int] | None = None,
    ) -> str:
        folder = f"data/{table.name}-{uuid.uuid4().hex}"
        path = f"{self.store.root}/{folder}"
        write(path)
        locations = {SINGLE_PARTITION: folder}
        if table.partition is not None:
            names = [
                name
                for name in storage.list_entries(self.store.spark, path)
                if name.startswith(PART)
            ]
            locations = {
                name.removeprefix(f"{PART}="): f"{folder}/{name}" for name in names
            }
        for part, location in locations.items():
            self._parts(table).setdefault(part, {})[location] = (
                weights[part] if weights else 1
            )
        return path

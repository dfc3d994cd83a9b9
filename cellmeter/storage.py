"""Shared storage: file system utilities, scratch space and atomic publishing.

Paths are resolved by the session's Hadoop file systems, so any storage Spark can write to is supported.
"""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cellmeter.session import settings

SUCCESS_MARKER = "_SUCCESS"
# Writer options for folders that are marked complete separately from the write.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
# Spark's default INT96 timestamp encoding is deprecated and has no statistics for data skipping.
_TIMESTAMP_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Shuffle files are not needed once the rows are written. By default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Like `qualify_path`, but percent-encoded for use in tasks."""
    return quote(qualify_path(spark, path), safe="/:@")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def expand_glob(spark: SparkSession, pattern: str) -> dict[str, bool]:
    """Map the URI of each file or folder matching a path or glob to whether it is visible.

    A name starting with `_` or `.` is hidden if matched by a wildcard, but visible if given literally.
    """
    fs, hadoop_path = _resolve(spark, pattern)
    unescaped = re.sub(r"\\(.)", r"\1", qualify_path(spark, pattern))
    literal_names = {*unescaped.split("/"), *re.split(r"[/{,}]", unescaped)}
    uris = [
        entry.getPath().toUri().toString().rstrip("/")
        for entry in fs.globStatus(hadoop_path) or []
    ]
    return {
        uri: literal_names.issuperset(re.findall(r"/([_.][^/]*)", unquote(uri)))
        for uri in uris
    }


def literal_path(uri: str) -> str:
    """Convert a URI to a path with glob characters escaped for Spark's readers."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def list_visible_paths(spark: SparkSession, source: str | Sequence[str]) -> list[str]:
    """Expand paths or globs to visible paths, since Spark skips hidden names in a folder but not in glob matches.

    Raises `FileNotFoundError` if a path or glob has no visible match.
    """
    paths = []
    for pattern in [source] if isinstance(source, str) else source:
        if not (
            visible_uris := [
                uri
                for uri, is_visible in expand_glob(spark, pattern).items()
                if is_visible
            ]
        ):
            raise FileNotFoundError(f"no such file or folder: {pattern}")
        paths += map(literal_path, visible_uris)
    return paths


def get_mount_targets(spark: SparkSession, path: str) -> dict[str, str]:
    """If the path is in a `viewfs` mount table, map each mount point URI to its target URI."""
    fs, _ = _resolve(spark, path)
    if fs.getUri().getScheme() != "viewfs":
        return {}
    mounts = [
        fs.makeQualified(mount.getMountedOnPath()) for mount in fs.getMountPoints()
    ]
    return {
        mount.toUri().toString(): fs.resolvePath(mount).toUri().toString().rstrip("/")
        for mount in mounts
    }


def resolve_locations(spark: SparkSession, uri: str) -> dict[str, str]:
    """Map a URI, and any `viewfs` mount points under it, to their physical storage locations."""
    if not uri.startswith("viewfs:"):
        return {uri: uri}
    path = f"{unquote(uri)}/"
    fs, hadoop_path = _resolve(spark, path)
    resolved_uri = fs.resolvePath(hadoop_path).toUri().toString().rstrip("/")
    mounts = {
        mount: target
        for mount, target in get_mount_targets(spark, path).items()
        if mount.startswith(f"{uri}/")
    }
    return (
        mounts if resolved_uri.startswith("viewfs:") else {uri: resolved_uri} | mounts
    )


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to `count` raw bytes from the start of a file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(count))


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a manifest."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise `FileExistsError` if the path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"refusing to overwrite {path}")


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    require_absent(spark, target)
    fs, hadoop_path = _resolve(spark, target)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def _temp_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a uniquely named temporary folder and delete it, with any remaining contents, on exit."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, out: str) -> Iterator[str]:
    """Yield a hidden staging path that is renamed to `out` if the block succeeds.

    Fails if `out` already exists. The success marker is written last, so an interrupted run leaves
    no output that appears complete, even on stores that implement rename as a copy.
    """
    require_absent(spark, out)
    parent = posixpath.dirname(qualify_path(spark, out))
    with _temp_folder(spark, f"{parent}/_draft") as folder:
        yield f"{folder}/output"
        rename(spark, f"{folder}/output", out)
    write_text_file(spark, f"{out}/{SUCCESS_MARKER}", "")


def is_published(spark: SparkSession, out: str) -> bool:
    """Return whether the output has a success marker."""
    return exists(spark, f"{out}/{SUCCESS_MARKER}")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return qualify_path(spark, folder)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cellmeter-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    folder = f"{_get_checkpoint_dir(spark)}/cellmeter-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{folder}/{name}"


def write_parquet(
    rows: DataFrame,
    path: str,
    split_by: Sequence[str] = (),
    options: dict | None = None,
) -> None:
    """Write rows to a new folder as Parquet, partitioned by the `split_by` columns."""
    with settings(rows.sparkSession, _TIMESTAMP_SETTINGS):
        rows.write.options(**NO_SUCCESS_MARKER_OPTIONS, **options or {}).partitionBy(
            *split_by
        ).parquet(path)


def save(rows: DataFrame, path: str, options: dict | None = None) -> DataFrame:
    """Write rows as a new Parquet table and return that table."""
    write_parquet(rows, path, options=options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_table(rows: DataFrame, out: str) -> DataFrame:
    """Publish rows as a new Parquet table and return that table."""
    with publishing(rows.sparkSession, out) as staging_path:
        write_parquet(rows, staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(out)


def _write_and_reload(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict]:
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        saved_df = save(rows, path)
    return saved_df, observation.get if metrics else {}


def materialize(rows: DataFrame) -> DataFrame:
    """Compute rows once and truncate their lineage by writing a table that survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "rows"), {})[0]


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics observed in the same pass.

    The metrics are collected in the write stage, where Spark counts each task once regardless of retries.
    """
    return _write_and_reload(rows, scratch_path(rows.sparkSession, "rows"), metrics)


class IterationCheckpointer:
    """Materializes iterations that each depend only on the previous one, retaining only the latest."""

    def __init__(self):
        self._latest = None

    def store(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Like `materialize_with_metrics`, but also delete the previous iteration's table after the write."""
        path = scratch_path(rows.sparkSession, "pass")
        result = _write_and_reload(rows, path, metrics)
        if self._latest:
            fs, hadoop_path = _resolve(rows.sparkSession, self._latest)
            fs.delete(hadoop_path, True)
        self._latest = path
        return result

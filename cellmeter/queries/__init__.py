"""Named queries that run each job and analysis against a directory of archive tables.

A query is a function of `(spark, data_dir)` that returns a DataFrame, and its docstring describes the
output rows. For jobs that read files or a stream, the query restores or replays the whole table as input,
directs the job's output to a scratch directory under `spark.checkpoint.dir`, and returns that output.

Unless a query documents otherwise:

* Traffic is in bytes. Null counters are treated as 0, and negative corrections are included as is.
* Lines and records are not deduplicated.
* Strings are compared exactly and sorted by UTF-8 bytes. The empty string is a valid phone.
* Records are excluded if a phone, timestamp or gateway used as a grouping or sort key is null.
* Hours, days, weeks and months are in UTC, regardless of the session time zone.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellmeter.queries import (
    audits,
    estimates,
    exports,
    files,
    incremental,
    models,
    network,
    phones,
    reports,
    sites,
    steps,
    streams,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    reports,
    steps,
    files,
    audits,
    incremental,
    phones,
    usage,
    network,
    sites,
    exports,
    estimates,
    streams,
    models,
)


def catalog() -> dict[str, Query]:
    """Return all queries (the public functions of the `TOPICS` modules), keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

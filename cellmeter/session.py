"""Spark session creation and job configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

KIB = 1024
MIB = 1024 * KIB

# Spark's default open cost is 4 MiB per file, which leaves partitions of tiny files nearly empty.
OPEN_COST_BYTES = 64 * KIB
# Maximum bytes of small files read by one task.
MAX_PARTITION_BYTES = 256 * MIB

JOB_SETTINGS = {
    "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
    "spark.sql.files.maxPartitionBytes": str(MAX_PARTITION_BYTES),
    # A sum that overflows 64 bits must fail the job rather than wrap around and produce an incorrect bill.
    "spark.sql.ansi.enabled": "true",
}
_CACHE_SETTINGS = {
    # Without this, a cached result keeps every shuffle partition, however few rows it has.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached data is read only two or three times, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}
_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    # Lets identical iterations reuse generated code, so it is compiled and warmed up only once.
    "spark.sql.codegen.useIdInClassName": "false",
}
# Number of narrow rows needed to justify the overhead of a separate task.
ROWS_PER_TASK = 20_000


def build_session(app_name: str = "cellmeter") -> SparkSession:
    """Return a session with `JOB_SETTINGS`; master and resources are left to `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=JOB_SETTINGS).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def without_adaptive_execution(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Disable adaptive query execution (AQE) in the block and size shuffles for a known row count.

    AQE replans after every stage and does not preserve the partitioning of cached data. Both are
    expensive over many identical iterations, and bring no benefit when hot keys are already split.
    """
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_TASK + 1
    )
    return settings(
        spark, _LOOP_SETTINGS | {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed."""
    with settings(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()

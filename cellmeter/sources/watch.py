"""Streaming file sources. Move each file into the folder atomically, or keep it hidden until it is complete."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cellmeter.sources.text import as_lines


def _create_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    # By default Spark silently skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def watch_lines(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream text files like `read_lines`. `batch_bytes` splits a backlog into micro-batches of that size."""
    return as_lines(_create_stream_reader(spark, batch_bytes).text(folder))


def watch_table(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder, with the same batching as `watch_lines`."""
    return _create_stream_reader(spark, batch_bytes).schema(schema).parquet(folder)

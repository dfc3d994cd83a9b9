"""Readers for the corpus tables, each stored as `NAME.parquet` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter import storage
from cellmeter.session import MIB

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Below this size per core, repartitioning is cheaper than limiting parallelism to the table's few row groups.
_BYTES_PER_CORE = 4 * MIB


def _read_texts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        len(df.inputFiles()) < cores
        and storage.get_size_bytes(spark, path) < cores * _BYTES_PER_CORE
    )
    return df.repartition(cores) if needs_repartition else df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain-text documents with their language, source and length."""
    return _read_texts(spark, f"{data_dir}/documents.parquet", DOCUMENTS_SCHEMA)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw crawled web pages."""
    return _read_texts(spark, f"{data_dir}/pages.parquet", PAGES_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (1 or 0) `quality` and `toxic` labels, which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (`item_id`, `text`) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")

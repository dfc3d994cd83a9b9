"""Utilities for Python code that runs on executors."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

# Maximum number of rows from an Arrow batch held as Python objects at a time.
BATCH_ROWS = 256


class _CloudpickleWrapper:
    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object of bounded size with cloudpickle, since its class may not be importable on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def slice_batches(batches: Iterable, max_rows: int = BATCH_ROWS) -> Iterator:
    """Split Arrow arrays or batches into slices of at most `max_rows` rows."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def apply_batched_udf(func: Callable, return_type: str, *args: Column) -> Column:
    """Apply a row-wise function to columns, such as full texts, as an Arrow UDF. `return_type` is a DDL string."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = zip(*[slice_batches([column]) for column in columns])
        results = [
            pa.array(
                list(map(func, *[array.to_pylist() for array in chunk])), arrow_type
            )
            for chunk in chunks
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(apply, spark_type)(*args)


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers. Multiplying by one is a bijection on 64-bit values."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def hash_ngrams(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Hash every word n-gram, where n is `len(weights)` and `weights` comes from `odd_multipliers`."""
    if len(hashes) < len(weights):
        return hashes[:0]
    return mix64(np.correlate(hashes, weights))


def build_spanning_forest(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Use union-find to reduce edge batches to one edge from each non-root node to its component's minimum node."""
    parent = np.arange(num_nodes)
    for left, right in edge_batches:
        while (unmerged := parent[left] != parent[right]).any():
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent[parent] != parent).any():
                parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(num_nodes))
    return non_roots, parent[non_roots]

"""Column expressions shared by the operators, and helpers that add results without affecting other columns."""

import json
import string
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_col), F.lit(""))


def text_bytes(text_col: str = "text") -> Column:
    """Return the UTF-8 bytes of `text_or_empty`."""
    return text_or_empty(text_col).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def id_sort_key(id_col: str = "doc_id") -> Column:
    """Return a non-null sort key that orders null IDs last."""
    return F.coalesce(F.col(id_col).cast("long"), F.lit(_NULL_ID_SENTINEL))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a sortable key that distinguishes rows with null or duplicate IDs by text hash. Identical rows share it."""
    # Cast to the exact type the key has once stored, so a join with stored keys can reuse the existing partitioning.
    return F.struct(id_sort_key(id_col), F.xxhash64(text_or_empty(text_col))).cast(
        "struct<id: long, text_hash: long>"
    )


def nested_literal(value, data_type: str) -> Column:
    """Build a nested literal, such as a model, from lists and dicts."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and bind it in `body`, which would otherwise re-evaluate it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of an array of non-negative numbers with an O(n log n) Hillis-Steele scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - offset), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1))), values, scan_step
        )

    return let(numbers, scan)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def with_derived_columns(
    df: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Compute an expensive `value` once per row, and add the columns that `derive` builds from it."""
    temp_col = _temp_column_name()
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(derive(F.col(temp_col))))
        .drop(temp_col)
    )


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `lookup_df` and add the columns that `derive` builds from the match (a struct, null if unmatched).

    The `key` column of `lookup_df` must be unique. Spark broadcasts it only if its size statistics show it is small.
    """
    key_col = _temp_column_name()
    match_col = _temp_column_name()
    struct_df = lookup_df.select(
        F.col("key").alias(key_col),
        F.struct(*lookup_df.drop("key").columns).alias(match_col),
    )
    joined_df = df.withColumn(key_col, join_key).join(struct_df, key_col, "left")
    return joined_df.withColumns(dict(derive(F.col(match_col)))).drop(
        key_col, match_col
    )


def anti_join_on_key(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Drop the rows whose `join_key` appears in the `key` column of `lookup_df`."""
    key_col = _temp_column_name()
    return df.join(
        lookup_df.select(F.col("key").alias(key_col)),
        join_key == F.col(key_col),
        "anti",
    )

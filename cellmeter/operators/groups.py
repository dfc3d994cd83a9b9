"""Add group-level aggregates to rows, using salting to handle skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 256
_MASK_BITS = 64


def salt_bucket(*salt_by: Column | str) -> Column:
    """Return a salt below `SALT_BUCKETS`, hashed from columns that vary within a group."""
    return F.pmod(F.xxhash64(*salt_by), F.lit(SALT_BUCKETS))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's group, like a window function but without shuffling the group to one task.

    A plain join to the aggregates would have the same skew, since adaptive execution does not split a
    skewed join whose other side is grouped by the join key. Instead, rows are salted by `salt_by`, a
    column that varies within a group, and each group's aggregates are replicated to the salts it uses.
    """
    salted = df.withColumn("_salt", salt_bucket(salt_by))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    # Track salts in bitmasks rather than a set, so Spark can keep using its fast hash aggregation.
    word = F.expr(f"_salt DIV {_MASK_BITS}")
    bit = F.expr(f"shiftleft(1L, int(_salt % {_MASK_BITS}))")
    masks = [
        F.bit_or(F.when(word == word_index, bit))
        for word_index in range(SALT_BUCKETS // _MASK_BITS)
    ]
    aggregates_by_salt = (
        salted.groupBy(*keys)
        .agg(*agg_exprs, F.array(*masks).alias("_masks"))
        .select("*", F.posexplode("_masks").alias("_word", "_mask"))
        .filter(F.col("_mask").isNotNull())
        .withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(_MASK_BITS - 1))))
        .filter(F.getbit("_mask", "_bit") == 1)
        .select(
            *keys,
            *aggregates,
            (F.col("_word") * _MASK_BITS + F.col("_bit")).cast("long").alias("_salt"),
        )
    )
    return salted.join(aggregates_by_salt, [*keys, "_salt"]).drop("_salt")

"""Running sums, ranks and top-N rows for groups that are too large for one task.

A plain window shuffles a whole group to one task. Here each group is split into consecutive slices of
its sort order. Each slice is accumulated independently and then offset by the preceding slices, which
requires only one summary row per slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.storage import materialize


def sliced_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    slice_no: Column,
    order: Sequence[Column | str],
    **sums: Column,
) -> DataFrame:
    """Add running sums per group. `slice_no` must be non-decreasing along `order`.

    Each keyword adds two columns: NAME, the sum up to and including the row, and NAME_overall, the
    group total. Neither the keys nor the summed values may be null.
    """
    sliced = df.withColumn("_slice", slice_no)
    group_window = Window.partitionBy(*keys)
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .withColumns(
            {f"{name}_overall": F.sum(name).over(group_window) for name in sums}
        )
        .withColumns(
            {
                name: F.sum(name).over(group_window.orderBy("_slice")) - F.col(name)
                for name in sums
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(offsets, [*keys, "_slice"])
        .withColumns(
            {
                name: F.col(name) + F.sum(value).over(running_window)
                for name, value in sums.items()
            }
        )
        .drop("_slice")
    )


def sliced_earlier_max(
    df: DataFrame,
    keys: Sequence[str],
    slice_no: Column,
    order: Sequence[Column | str],
    value_col: str,
) -> DataFrame:
    """Add `earlier_max`, the maximum of `value_col` over the group's preceding rows, or null for its first row."""
    sliced = df.withColumn("_slice", slice_no)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_maxima = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.max(value_col).alias("earlier_max"))
        .withColumn("earlier_max", F.max("earlier_max").over(preceding_slices))
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.join(preceding_maxima, [*keys, "_slice"])
        .withColumn(
            "earlier_max",
            F.greatest("earlier_max", F.max(value_col).over(preceding_rows)),
        )
        .drop("_slice")
    )


def running_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **sums: Column
) -> DataFrame:
    """Like `sliced_running_sums`, for sort orders without natural slices. With empty `keys`, all rows form one group.

    Spark samples the rows to build evenly sized range partitions. These are materialized, because
    sampling again would produce different boundaries.
    """
    partitioned = df.repartitionByRange(*keys, *order)
    materialized = materialize(
        partitioned.withColumns({"_all": F.lit(0), "_range": F.spark_partition_id()})
    )
    return sliced_running_sums(
        materialized, keys or ["_all"], F.col("_range"), order, **sums
    ).drop("_all", "_range")


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, ranked from 1.

    For limits below `spark.sql.optimizer.windowGroupLimitThreshold`, Spark applies the limit before
    the shuffle, so a group's task receives `limit` rows per upstream task rather than the whole group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)

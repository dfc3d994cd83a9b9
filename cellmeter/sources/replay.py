"""Replay an archive table through incremental and streaming jobs in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter import storage
from cellmeter.functions.times import DAY, time_slot
from cellmeter.session import MIB
from cellmeter.sources.watch import watch_lines, watch_table

BATCHES = 3


def _find_batch_boundaries(
    df: DataFrame, batches: int, by: str = "received_at"
) -> list[int]:
    """Find the UTC midnights, as epoch seconds, that split `df` into batches of similar size."""
    daily_counts = sorted(df.groupBy(time_slot(by, DAY)).count().collect())
    boundaries = []
    batch_rows = 0
    remaining_rows = sum(row_count for _, row_count in daily_counts)
    for day, row_count in daily_counts:
        # Start a new batch if most of this day's rows would exceed the current batch's share of the remaining rows.
        if batch_rows and batch_rows + row_count / 2 > remaining_rows / (
            batches - len(boundaries)
        ):
            boundaries.append(day * DAY)
            batch_rows, remaining_rows = 0, remaining_rows - batch_rows
        batch_rows += row_count
    return boundaries


def split_daily_batches(
    df: DataFrame, batches: int = BATCHES, by: str = "received_at"
) -> list[DataFrame]:
    """Split `df` into at most `batches` consecutive batches on UTC day boundaries of the timestamp column `by`."""
    batch_dfs = []
    for boundary in _find_batch_boundaries(df, batches, by):
        is_earlier = F.col(by) < F.timestamp_seconds(F.lit(boundary))
        batch_dfs.append(df.filter(is_earlier))
        df = df.filter(~is_earlier)
    return [*batch_dfs, df]


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    *,
    batches: int = BATCHES,
    as_text: bool = False,
) -> None:
    """Run a streaming job over a table by delivering it as files to a watched folder.

    The table is split as in `split_daily_batches` and staged in one pass. After each delivery, `start_query`
    is called with the stream and the query runs to completion, so every delivery also restarts the job from
    its checkpoint. With `as_text`, only the `line` column is delivered, as text files.
    """
    spark = df.sparkSession
    scratch_dir = storage.scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    input_dir = f"{scratch_dir}/inbox"
    boundaries = _find_batch_boundaries(df, batches)
    delivery = sum(
        (
            (F.unix_seconds("received_at") >= boundary).cast("int")
            for boundary in boundaries
        ),
        F.lit(0),
    )
    deliveries_df = df.select("line" if as_text else "*", delivery.alias("delivery"))
    storage.make_folder(spark, input_dir)
    if as_text:
        deliveries_df.write.partitionBy("delivery").text(staging_dir)
        stream_df = watch_lines(spark, input_dir)
    else:
        # Small row groups let all tasks read a delivery in parallel even when it has few files.
        storage.write_parquet(
            deliveries_df, staging_dir, ["delivery"], {"parquet.block.size": 4 * MIB}
        )
        stream_df = watch_table(spark, input_dir, df.schema)
    for delivery_id in range(len(boundaries) + 1):
        if storage.exists(spark, f"{staging_dir}/delivery={delivery_id}"):
            storage.rename(
                spark,
                f"{staging_dir}/delivery={delivery_id}",
                f"{input_dir}/delivery-{delivery_id}",
            )
            start_query(stream_df).awaitTermination()

"""Base class for streaming jobs that incrementally update stored tables.

Records can arrive days late or with clock skew, and must still be counted. A watermark would drop
them, and without one, state would grow unbounded in executor memory. These jobs therefore keep their
state in stored tables and merge each micro-batch into the affected partitions.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellmeter.errors import ReconciliationError
from cellmeter.sinks.store import Change, Store


def build_checkpointed_writer(
    stream: DataFrame, root: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers at an interval such as "5 minutes", or `availableNow` if unset."""
    writer = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


class StreamJob(ABC):
    """A streaming job that applies each micro-batch exactly once to the tables under `root`.

    The batch ID is committed together with the batch's writes, so a batch that Spark replays after
    a restart is skipped. The checkpoint is also under `root` and must stay with the tables: the
    job fails if the two are out of sync, rather than lose or duplicate records.
    """

    # Required input columns.
    READS: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply row-level transformations to the stream before it is split into micro-batches."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, change: Change) -> None:
        """Write the table updates for one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output as of the last committed batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without a `trigger_interval`, it processes the available data and stops."""
        writer = build_checkpointed_writer(
            self.prepare(stream.select(*self.READS)), self.store.root, trigger_interval
        )
        return writer.foreachBatch(self._apply).start()

    def close(self) -> None:
        """Flush any pending output. Call after the input has ended and the stream is stopped."""

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        committed_id = self.store.progress.get("batch_no", -1)
        if batch_id not in (committed_id, committed_id + 1):
            raise ReconciliationError(
                f"the checkpoint offers batch {batch_id}, but the tables are at {committed_id}"
            )
        if batch_id == committed_id:
            return
        with self.store.change() as change:
            self.update(batch, change)
            change.progress["batch_no"] = batch_id

"""Base class for streaming jobs, providing checkpointing and exactly-once output."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripwright.sources.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory.

    On restart, Spark replays the unfinished batch with the same batch ID. That ID is the version of
    every table the batch writes, so a replay neither loses nor duplicates rows.

    No job sets a watermark: points can arrive days late and some clocks run ahead, so one future
    timestamp could advance the watermark and drop valid points. State that would grow unbounded
    without a watermark is kept in Parquet tables rather than in the state store.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose batches are passed to `apply`. Defaults to the input stream."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the main output table as of the last completed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or with an available-now trigger if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.foreachBatch(self._run_batch).start(
            checkpointLocation=f"{self.path}/progress"
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream_df).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, version: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, version)

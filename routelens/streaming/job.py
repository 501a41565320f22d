"""Base classes for starting, stopping and resuming streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from routelens.files import Folder
from routelens.plans.scratch import scratch_scope
from routelens.session import configure
from routelens.streaming.tables import BatchTable, CompactionResult


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one location, which all executors must be able to access."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.folder = Folder(spark, location)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Trigger every `interval` or, if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(stream_df)
            .option("checkpointLocation", self.folder.join("progress"))
            .trigger(**trigger)
            .start()
        )

    def run(self, stream_df: DataFrame, interval: str | None = None) -> None:
        """Start the query and block until it terminates."""
        query = self.start(stream_df, interval)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""


class MicroBatchJob(StreamJob):
    """A streaming job that writes with `foreachBatch`. After a failure, Spark replays the same micro-batch.

    Its `tables` are compacted every `compact_every` batches to limit the number of directories and files.
    """

    output_mode = "append"
    compact_every = 12
    tables: Sequence[BatchTable] = ()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.write_batch(batch_df, batch_id)
            if (batch_id + 1) % self.compact_every == 0:
                self.compact()

        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )

    def compact(self) -> list[CompactionResult]:
        """Compact the batch directories of the job's tables. Call this only while the job is stopped."""
        return [table.compact() for table in self.tables]

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede `foreachBatch`, including any stateful aggregation."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

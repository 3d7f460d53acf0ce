"""Base classes for streaming jobs that append rows or merge them into stored tables.

No job uses a watermark, because lines can arrive months late and none may be dropped. Each job
stores its checkpoint and tables under one path and resumes from there on restart.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patronage.plans.job_config import JobConfig
from patronage.sources.scratch import scratch_scope
from patronage.sources.store import OutputTable


class StreamJob(ABC):
    """A job that incrementally updates a stored result from a stream."""

    # Name of the standard table that the job consumes.
    source = "transaction_lines"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def configured(cls, spark: SparkSession, path: str, config: JobConfig) -> StreamJob:
        """Create the job from the relevant settings in ``config``."""
        return cls(spark, path)

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    @abstractmethod
    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the prepared stream."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a batch every ``interval``, or if unset, process all available data and stop."""
        writer = self.prepare(stream_df).writeStream
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return self._with_sink(checkpointed_writer).trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()


class AppendJob(StreamJob):
    """Appends rows through Spark's file sink, whose metadata log gives exactly-once output."""

    schema: str
    partition_by: str

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/rows")

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        parquet_writer = writer.format("parquet").partitionBy(self.partition_by)
        return parquet_writer.option("path", f"{self.path}/rows")


class MergeJob(StreamJob):
    """Merges each batch into stored tables.

    Each table is committed together with its batch ID to make writes idempotent. When Spark replays
    the last batch after a restart, only tables that have not yet committed it are updated.
    """

    @abstractmethod
    def revise(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge batch ``batch_id`` into the tables."""

    @staticmethod
    def is_behind(table: OutputTable, batch_id: int) -> bool:
        """Return whether the table has yet to commit batch ``batch_id``."""
        return table.note().get("batch", -1) < batch_id

    def _with_sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.revise(batch_df, batch_id)

        return writer.outputMode("update").foreachBatch(process_batch)

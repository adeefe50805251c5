"""Base class for streaming jobs, each of which stores its tables and checkpoint in one directory."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casetide.storage.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that writes each micro-batch to tables using ``foreachBatch``.

    After a restart, Spark replays the unfinished batch with the same batch ID. Tables skip a batch
    they have already committed, which gives exactly-once semantics, provided that `apply` writes each
    table only after writing everything derived from that table.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.checkpoint = f"{folder}/checkpoint"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one micro-batch of the prepared stream. Spark commits state only if ``batch_df`` is fully consumed."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. "1 minute") or with ``availableNow`` if it is None."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, str(batch_id))

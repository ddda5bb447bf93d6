"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairloom.sources.folders import pin_settings
from pairloom.sources.stores import KeyedTable


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and state in one folder on shared storage.

    Restarting with the same folder resumes the job. Spark replays an unfinished micro-batch with
    the same batch ID and rows, and store writes are idempotent by batch ID, so a failure causes no
    data loss or duplicates. The state is only valid for the given ``settings``: the job raises
    ``ValueError`` if the folder was written with different ones.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, **settings: object):
        self.spark = spark
        self.folder = folder
        self._state_id = pin_settings(spark, folder, **settings)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which determine the columns that are read."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the outputs and the state for one micro-batch of the prepared stream."""

    def label(self, batch_id: int) -> str:
        """Return the label used to publish a batch, unique across jobs that share a topic."""
        return f"{self._state_id}-{batch_id}"

    def start(self, stream: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start the job, passing any ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint())
            .foreachBatch(self.process)
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all currently available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
        return self

    def _checkpoint(self) -> str:
        """Return the checkpoint path after verifying that the checkpoint matches the stored state.

        A new checkpoint would restart batch IDs at 0, so new batches would be skipped as replays.
        """
        path = f"{self.folder}/checkpoint"
        checkpoint_id = pin_settings(self.spark, path)
        try:
            pin_settings(self.spark, f"{self.folder}/_owner", checkpoint=checkpoint_id)
        except ValueError as exc:
            raise ValueError(
                f"{path} was replaced; start over in a new folder"
            ) from exc
        return path


class LiveTable(StreamJob):
    """A streaming aggregation that upserts changed rows into a table for downstream readers."""

    output_mode = "update"
    keys: str
    values: str

    def __init__(self, spark: SparkSession, folder: str, **settings: object):
        super().__init__(spark, folder, **settings)
        self.table = KeyedTable(spark, f"{folder}/table", self.keys, self.values)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.changes.has(batch_id):
            # Force evaluation on replay: Spark commits aggregation state only for computed batches.
            batch_df.write.format("noop").mode("append").save()
        self.table.upsert(batch_df, batch_id)

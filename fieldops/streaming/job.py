"""Base class for streaming jobs: starting, resuming and processing the backlog."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from fieldops.sources.scratch import create_scratch_folder
from fieldops.sources.tables import Tables
from fieldops.streaming.tables import BatchLog, SnapshotTable


class FeedJob(ABC):
    """A streaming job that reads the feeds at ``location`` and writes tables under ``state_dir``.

    Reusing a ``state_dir`` resumes the job from its checkpoint. If it is omitted, the job is a
    one-off run that writes to the cluster's shared scratch directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        state_dir: str | None = None,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.tables = Tables(spark, location)
        self.state = str(state_dir or create_scratch_folder(spark))
        self._files_per_batch = files_per_batch

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the job's input from the feeds as a streaming DataFrame."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables. Must be idempotent, even after a partial run."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. ``"1 minute"``), or process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.source().writeStream.foreachBatch(self.process).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.state}/checkpoint").start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _feed(self, name: str) -> DataFrame:
        return self.tables.read_stream(name, self._files_per_batch)

    def _log(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        block: Column,
        withdrawn: str = "false",
    ) -> BatchLog:
        return BatchLog(
            self.spark, f"{self.state}/{name}", schema, key, block, expr(withdrawn)
        )

    def _snapshots(self, name: str, schema: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.state}/{name}", schema)

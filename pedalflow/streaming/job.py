"""Base classes for Structured Streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one folder.

    Batch N reads its tables as they were before version N and writes version N. Replays are
    therefore idempotent: a batch rerun after a restart only completes the missing writes.
    """

    output_mode = "append"

    # Spark opens one state store per shuffle partition in every batch, and the count cannot change
    # once checkpointed. Stateful jobs therefore set their own instead of using the session's.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        ``every`` is a trigger interval such as ``1 minute``. If omitted, the query processes all
        available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        if self.state_partitions is None:
            return writer.start()

        # A query copies the session config on start, so the setting can be restored immediately.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS)
        self.spark.conf.set(_SHUFFLE_PARTITIONS, self.state_partitions)
        try:
            return writer.start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class DatedStreamJob(StreamJob):
    """A streaming job in which each row only affects state within ``margin_days`` of its ``date``."""

    margin_days = 0

    @abstractmethod
    def update(self, batch: DataFrame, days: set[int], batch_id: int) -> None:
        """Apply one micro-batch. ``days`` holds the Unix epoch days whose state the batch needs."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch_days = batch.selectExpr("unix_date(date)").distinct().collect()
            offsets = range(-self.margin_days, self.margin_days + 1)
            self.update(
                batch,
                {day + offset for (day,) in batch_days for offset in offsets},
                batch_id,
            )
        finally:
            batch.unpersist()

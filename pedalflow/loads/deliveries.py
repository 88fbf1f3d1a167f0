"""An append-only trip table that ingests each delivery (source file) exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.loads.publish import PUBLISHED_COLUMNS, label_trips
from pedalflow.operators.frequency import sums
from pedalflow.sources.schemas import ddl
from pedalflow.storage.versions import VersionedFolder
from pedalflow.storage.workspace import materialize_with_metrics


class DeliveryTable:
    """Published trips partitioned by ride month, with a ledger of ingested source files.

    Each load commits its rows and ledger entries atomically in one version folder, so a failure
    cannot leave them out of sync. Late-arriving rides are appended without rewriting their month.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path, ddl(PUBLISHED_COLUMNS))

    def load(self, trips: DataFrame, max_deliveries: int | None = None) -> int:
        """Append the deliveries in ``trips`` that are not in the ledger, and return their count.

        ``max_deliveries`` caps the batch size, oldest first, leaving the rest for a later run.
        Trips without a valid start time are dropped.
        """
        new_files = (
            trips.select("source_file")
            .distinct()
            .join(self.ledger(), "source_file", "anti")
        )
        if max_deliveries is not None:
            new_files = new_files.orderBy("source_file").limit(max_deliveries)
        batch_files, metrics = materialize_with_metrics(
            new_files, deliveries=F.count("*")
        )
        if metrics["deliveries"]:
            labelled = label_trips(trips.join(batch_files, "source_file", "left_semi"))
            rows = labelled.filter("started_at IS NOT NULL").selectExpr(
                *PUBLISHED_COLUMNS
            )
            with self.folder.writing() as path:
                rows.hint("rebalance", "ride_month").write.partitionBy(
                    "ride_month"
                ).parquet(path)
                batch_files.write.parquet(f"{path}/_ledger/entries")
        return metrics["deliveries"]

    def ledger(self) -> DataFrame:
        """Return the ``source_file`` of every ingested delivery."""
        paths = [
            f"{self.folder.location(v)}/_ledger/entries" for v in self.folder.versions()
        ]
        return self.spark.read.schema("source_file string").parquet(*paths)

    def read(self) -> DataFrame:
        """Read all stored trips."""
        return self.folder.read().selectExpr(*PUBLISHED_COLUMNS)

    def summary(self) -> DataFrame:
        """Return total ``rides`` and ``travel_seconds`` per ``ride_month`` and ``source_file``."""
        stored = self.read().withColumnRenamed("travel_time", "travel_seconds")
        return stored.groupBy("ride_month", "source_file").agg(
            F.count("*").alias("rides"), *sums("travel_seconds")
        )

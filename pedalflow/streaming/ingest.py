"""Streaming ingestion of trip files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.text import trip_file_period
from pedalflow.loads.screened import LOADED_TRIP_COLUMNS, VersionedLoadTable
from pedalflow.operators.frequency import sums
from pedalflow.sources.trip_lines import check_trip_lines
from pedalflow.streaming.job import StreamJob


class TripIngest(StreamJob):
    """Append each line of a :func:`~pedalflow.sources.files.stream_lines` stream exactly once.

    Valid lines are loaded into ``table`` as flattened trips; invalid lines go to its quarantine.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedLoadTable(spark, f"{folder}/trips", LOADED_TRIP_COLUMNS)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return check_trip_lines(lines)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)

    def result(self) -> DataFrame:
        """Return ``period, outcome, lines, travel_seconds`` totals.

        ``outcome`` is either ``loaded`` or the quarantine reason.
        """
        loaded, quarantined = self.table.everything()
        lines = loaded.selectExpr(
            "period", "'loaded' AS outcome", "travel_time AS travel_seconds"
        )
        lines = lines.union(
            quarantined.select(trip_file_period("file_name"), "reason", F.lit(0))
        )
        return lines.groupBy("period", "outcome").agg(
            F.count("*").alias("lines"), *sums("travel_seconds")
        )

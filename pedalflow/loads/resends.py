"""Incremental upserts of corrected and new rides, at a cost proportional to the changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.frequency import sums
from pedalflow.operators.ranking import latest_per_key
from pedalflow.sources.schemas import TRIP_COLUMNS
from pedalflow.storage.keyed import SumTable, UpsertTable
from pedalflow.storage.workspace import materialize_with_metrics


def deduplicate(trips: DataFrame) -> DataFrame:
    """Return one flat row per ride from its latest ``source_file``, with a ``copies`` count."""
    latest = F.max_by(F.struct(*TRIP_COLUMNS, "source_file"), "source_file").alias(
        "latest"
    )
    # Also group by the hash, so the sort can quickly distinguish ids that share a long prefix.
    by_ride = trips.groupBy(F.xxhash64("ride_id"), "ride_id")
    rides = by_ride.agg(latest, F.count("*").alias("copies"))
    return rides.select("ride_id", "latest.*", "copies")


class RideTable(UpsertTable):
    """One row per ride, with its ``status`` and the ``resend_id`` that last changed it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["ride_id"], schema=None)

    def create(self, rides: DataFrame) -> None:
        """Write the initial version from rows with unique ``ride_id``, unless the table exists."""
        if self.folder.versions():
            return
        value_cols = [name for name in rides.columns if name != "ride_id"]
        metadata_exprs = ["'kept' AS status", "bigint(NULL) AS resend_id"]
        self.commit(
            rides.selectExpr("ride_id", *metadata_exprs, *value_cols), version=0
        )

    def merge(self, resends: DataFrame) -> int:
        """Upsert the latest resend for each ride, and return the number of rides changed.

        A resend that is no newer than the stored one is ignored, so merges are idempotent and
        order-independent. An ``inserted`` ride keeps that status after later corrections.
        """
        stored = self.read()
        current_state = stored.selectExpr(
            "ride_id", "status AS was", "resend_id AS applied"
        )
        status = F.expr("IF(was IN ('kept', 'updated'), 'updated', 'inserted')")
        upserts = (
            latest_per_key(resends, self.key, ["resend_id"])
            .join(current_state, "ride_id", "left")
            .filter("applied IS NULL OR resend_id > applied")
            .withColumn("status", status)
        )
        changes, metrics = materialize_with_metrics(
            upserts.selectExpr(*stored.columns), rides=F.count("*")
        )
        if metrics["rides"]:
            self.commit(changes)
        return metrics["rides"]


class StationDayCounts(SumTable):
    """Departure counts per date and station, maintained incrementally from a :class:`RideTable`.

    The source table must have ``ride_date`` and ``start_station`` columns.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "ride_date date, station bigint, rides bigint"
        super().__init__(spark, path, ["ride_date", "station"], schema)

    def refresh(self, rides: RideTable) -> None:
        """Apply pending versions, decrementing each ride's old group and incrementing its new."""
        for version in range(self.folder.next_version(), rides.folder.next_version()):
            changed = rides.written_in(version)
            row_deltas = changed.selectExpr(
                "ride_date", "start_station AS station", "1 AS rides"
            )
            if version > 0:
                replaced = rides.read(before=version).join(
                    changed, "ride_id", "left_semi"
                )
                row_deltas = row_deltas.union(
                    replaced.selectExpr("ride_date", "start_station", "-1")
                )
            deltas = (
                row_deltas.filter("ride_date IS NOT NULL")
                .groupBy(self.key)
                .agg(*sums("rides"))
            )
            self.commit(deltas.filter("rides <> 0"), version)

    def compared_with(self, version: int) -> DataFrame:
        """Compare ``version`` with current counts: ``ride_date, station, rides_before, rides``."""
        baseline = self.read(before=version + 1).selectExpr(
            *self.key, "rides AS rides_before", "0 AS rides"
        )
        current = self.read().selectExpr(*self.key, "0 AS rides_before", "rides")
        comparison = (
            baseline.union(current)
            .groupBy(self.key)
            .agg(*sums("rides_before", "rides"))
        )
        return comparison.filter("rides_before > 0 OR rides > 0")

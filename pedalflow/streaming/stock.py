"""Streaming views of station stock levels."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.functions.times import HOUR
from pedalflow.operators.frequency import value_counts
from pedalflow.operators.intervals import sum_forward_window
from pedalflow.operators.ranking import latest_per_key
from pedalflow.sources.snapshots import TIME_ORDER, readings
from pedalflow.sources.trips import dated_trips
from pedalflow.storage.dated import DatePartitionedTable, upsert_by_key
from pedalflow.storage.versions import VersionedFolder
from pedalflow.streaming.job import DatedStreamJob, StreamJob


class StationStatus(StreamJob):
    """Track the latest reading per station from snapshots that may arrive out of order."""

    FIELDS = ["name", "dock_bikes", "free_bases", "total_bases", "no_available"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """station bigint, snapshot_id bigint, taken_at timestamp_ntz, name string,
                    dock_bikes int, free_bases int, total_bases int, no_available int"""
        self.status = VersionedFolder(spark, f"{folder}/status", schema)

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        return readings(snapshots, *self.FIELDS, keep_repeated_polls=True).drop(
            "recency"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        candidates = self.status.latest(before=batch_id).unionByName(batch)
        self.status.write(latest_per_key(candidates, ["station"], TIME_ORDER), batch_id)

    def result(self) -> DataFrame:
        return self.status.latest()


class LowStockDemand(DatedStreamJob):
    """Count departures in the hour after each low-stock alert.

    An alert is a reading of at most ``threshold`` bikes at an operational station. Alerts and
    per-second departure counts are stored in one timeline table, so arrival order does not matter.
    Each batch recomputes the window sums for the affected dates and upserts the changed alerts.
    """

    FIELDS = ["dock_bikes", "no_available"]

    # A new departure can match an alert from the previous day, whose one-hour window then lies
    # within those two dates. A one-day margin thus covers the full window of every changed alert.
    margin_days = 1

    def __init__(self, spark: SparkSession, folder: str, threshold: int = 2):
        super().__init__(spark, folder)
        self.low = threshold
        self.timeline = DatePartitionedTable(
            spark,
            f"{folder}/timeline",
            """station bigint, at timestamp_ntz, snapshot_id bigint, dock_bikes int,
               departures bigint, date date""",
        )
        self.alerts = DatePartitionedTable(
            spark,
            f"{folder}/alerts",
            """station bigint, snapshot_id bigint, taken_at timestamp_ntz, dock_bikes int,
               departures bigint, date date""",
            upsert_by_key(["station", "snapshot_id"]),
        )

    def prepare(self, snapshots: DataFrame, trips: DataFrame) -> DataFrame:
        alerts = (
            readings(snapshots, *self.FIELDS, keep_repeated_polls=True)
            .filter(f"no_available = 0 AND dock_bikes BETWEEN 0 AND {self.low}")
            .selectExpr("station", "taken_at AS at", "snapshot_id", "dock_bikes")
        )
        departures = dated_trips(trips.filter("start_station IS NOT NULL")).selectExpr(
            "start_station AS station", "started_at AS at"
        )
        events = alerts.unionByName(departures, allowMissingColumns=True)
        return events.selectExpr("*", "date(at) AS date")

    def update(self, batch: DataFrame, days: set[int], batch_id: int) -> None:
        self.timeline.commit(
            value_counts(batch, *batch.columns, name="departures"), batch_id
        )
        events = self.timeline.read_days(days, before=batch_id + 1)
        window_sums = sum_forward_window(
            events.selectExpr("*", f"int(version = {batch_id}) AS news"),
            key="station",
            time="at",
            marker=["snapshot_id", "dock_bikes", "version"],
            amounts=["departures", "news"],
            seconds=HOUR,
        )
        changed_alerts = window_sums.filter(
            f"news > 0 OR version = {batch_id}"
        ).selectExpr(
            "station",
            "snapshot_id",
            "at AS taken_at",
            "dock_bikes",
            "departures",
            "date(at) AS date",
        )
        self.alerts.commit(changed_alerts.distinct(), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("date", "version")

"""Streaming demand reports over flattened trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.times import hour_start, is_night, year_month
from pedalflow.operators.frequency import sums, value_counts
from pedalflow.operators.ranking import top_k
from pedalflow.reports.popularity import station_ranking_order
from pedalflow.sources.trips import ROUTE_KEY, dated_trips, station_events
from pedalflow.storage.dated import DatePartitionedTable, sum_by_key
from pedalflow.storage.versions import VersionedFolder
from pedalflow.streaming.job import DatedStreamJob, StreamJob


class MonthlyDemand(StreamJob):
    """Report day and night ride counts, active days and average daily rides per month.

    State is aggregated per date, which keeps the active day count exact.
    """

    output_mode = "complete"
    state_partitions = 2

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """ride_month string, rides bigint, day_rides bigint, night_rides bigint,
                    active_days bigint, avg_daily_rides double"""
        self.report = VersionedFolder(spark, f"{folder}/report", schema)

    def prepare(self, trips: DataFrame) -> DataFrame:
        night_rides = F.count_if(is_night(F.hour("started_at"))).alias("night_rides")
        return (
            dated_trips(trips)
            .groupBy("ride_date")
            .agg(F.count("*").alias("rides"), night_rides)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        monthly_demand = batch.groupBy(year_month("ride_date").alias("ride_month")).agg(
            F.expr("sum(rides) AS rides"),
            F.expr("sum(rides - night_rides) AS day_rides"),
            F.expr("sum(night_rides) AS night_rides"),
            F.expr("count(*) AS active_days"),
            F.expr("sum(rides) / count(*) AS avg_daily_rides"),
        )
        self.report.write(monthly_demand, batch_id)

    def result(self) -> DataFrame:
        return self.report.latest()


class WeeklyTopStations(StreamJob):
    """Track the top ``k`` start stations by ride count in each seven-day sliding window.

    Counts only increase, so a top-k station was either already in the top k or updated by the
    current batch. Each batch therefore ranks only those candidates rather than the full state.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, k: int = 10, state_partitions: int = 8
    ):
        super().__init__(spark, folder)
        self.k = k
        self.state_partitions = state_partitions
        schema = "window_start date, rank int, station bigint, rides bigint"
        self.leaders = VersionedFolder(spark, f"{folder}/leaders", schema)

    def prepare(self, trips: DataFrame) -> DataFrame:
        departures = dated_trips(trips.filter("start_station IS NOT NULL")).selectExpr(
            "start_station AS station",
            "ride_date",
            "explode(sequence(0, 6)) AS days_in",
        )
        return value_counts(
            departures, F.expr("ride_date - days_in AS window_start"), "station"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        candidates = (
            self.leaders.latest(before=batch_id)
            .drop("rank")
            .unionByName(batch)
            .groupBy("window_start", "station")
            .agg(F.max("rides").alias("rides"))
        )
        self.leaders.write(
            top_k(candidates, ["window_start"], station_ranking_order(), self.k),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.leaders.latest()


class StationHourlyFlow(DatedStreamJob):
    """Count departures and arrivals per station and clock hour, deduplicating redelivered rows.

    Rows with the same ride id and source file are duplicates, however far apart they arrive.
    Duplicates share a date, so a batch is checked only against the accepted rows for its own dates.
    """

    _IDENTITY = ["ride_id", "source_file"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accepted = DatePartitionedTable(
            spark,
            f"{folder}/accepted",
            """ride_id string, source_file string, date date, started_at timestamp_ntz,
               travel_time int, start_station bigint, end_station bigint""",
        )
        self.flow = DatePartitionedTable(
            spark,
            f"{folder}/flow",
            """station bigint, hour_start timestamp_ntz, date date, departures bigint,
               arrivals bigint""",
            sum_by_key(["station", "hour_start"], "departures", "arrivals"),
        )

    def prepare(self, trips: DataFrame) -> DataFrame:
        return dated_trips(trips).selectExpr(
            *self._IDENTITY,
            "ride_date AS date",
            "started_at",
            "travel_time",
            *ROUTE_KEY,
        )

    def update(self, batch: DataFrame, days: set[int], batch_id: int) -> None:
        existing_trips = self.accepted.read_days(days, before=batch_id)
        new_trips = batch.dropDuplicates(self._IDENTITY).join(
            existing_trips, self._IDENTITY, "left_anti"
        )
        self.accepted.commit(new_trips, batch_id)
        events = station_events(self.accepted.changes_of(batch_id))
        by_station_hour = events.groupBy(
            "station", hour_start("at").alias("hour_start")
        )
        counts = by_station_hour.agg(*sums("departures", "arrivals"))
        self.flow.commit(counts.selectExpr("*", "date(hour_start) AS date"), batch_id)

    def result(self) -> DataFrame:
        return self.flow.read().drop("date", "version")

"""Streaming sessionization of flattened trips by rider."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.functions.times import DAY, HOUR, plus_seconds, time_bucket
from pedalflow.sources.trips import HAS_RIDER, dated_trips
from pedalflow.storage.dated import DatePartitionedTable, upsert_by_key
from pedalflow.streaming.job import DatedStreamJob


class RiderSessions(DatedStreamJob):
    """Sessionize rides per ``user_day_code``, with at most ``gap_seconds`` between ride starts.

    Rides in the same ``gap_seconds`` time bucket always share a session, so each batch is
    pre-aggregated to one partial session per code and bucket. This limits even a skewed placeholder
    code to one row per bucket. Partial sessions are then merged with nearby stored sessions. When a
    late-arriving ride bridges two sessions, the later one is replaced by a tombstone (zero rides).
    """

    margin_days = 2

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = HOUR):
        if not 0 < gap_seconds <= DAY:
            raise ValueError(
                f"the gap must be from one second to one day, not {gap_seconds}"
            )
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        self.sessions = DatePartitionedTable(
            spark,
            f"{folder}/sessions",
            """user_day_code string, first_start timestamp_ntz, last_start timestamp_ntz,
               rides bigint, travel_seconds bigint, date date""",
            upsert_by_key(["user_day_code", "first_start"]),
        )

    def prepare(self, trips: DataFrame) -> DataFrame:
        rides = dated_trips(trips.filter(HAS_RIDER))
        return rides.selectExpr(
            "user_day_code", "started_at", "travel_time", "ride_date AS date"
        )

    def update(self, batch: DataFrame, days: set[int], batch_id: int) -> None:
        gap_bucket = time_bucket("started_at", self.gap_seconds).alias("slice")
        partial_sessions = batch.groupBy("user_day_code", gap_bucket).agg(
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
            F.count("*").alias("rides"),
            F.expr("coalesce(sum(travel_time), 0) AS travel_seconds"),
            F.lit(False).alias("stored"),
        )
        nearby_sessions = self.sessions.read_days(
            days, batch_id, batch.select("user_day_code").distinct()
        )
        stored = nearby_sessions.filter("rides > 0").drop("date", "version")
        intervals = partial_sessions.drop("slice").unionByName(
            stored.withColumn("stored", F.lit(True))
        )
        self.sessions.commit(_with_date(self._changes(intervals)), batch_id)

    def _changes(self, intervals: DataFrame) -> DataFrame:
        """Return new or updated sessions, plus tombstones for stored sessions merged into them."""
        rider_window = Window.partitionBy("user_day_code").orderBy(
            "first_start", "stored"
        )
        previous_end = F.max("last_start").over(
            rider_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_gap = F.col("first_start") <= plus_seconds(
            previous_end, self.gap_seconds
        )
        with_starts = intervals.withColumn(
            "opens", F.when(within_gap, None).otherwise(F.col("first_start"))
        )
        sessionized = with_starts.withColumn(
            "session", F.max("opens").over(rider_window)
        )

        needs_tombstone = "stored AND session < first_start"
        with_tombstones = sessionized.selectExpr(
            "*",
            f"explode(IF({needs_tombstone}, array(false, true), array(false))) AS blank",
        )
        return (
            with_tombstones.withColumn(
                "first_start", F.expr("IF(blank, first_start, session)")
            )
            .groupBy("user_day_code", "first_start")
            .agg(
                F.max("last_start").alias("last_start"),
                F.expr("sum(IF(blank, 0, rides)) AS rides"),
                F.expr("sum(IF(blank, 0, travel_seconds)) AS travel_seconds"),
                F.expr("any(blank OR NOT stored) AS changed"),
            )
            .filter("changed")
            .drop("changed")
        )

    def result(self) -> DataFrame:
        return self.sessions.read().filter("rides > 0").drop("date", "version")


def _with_date(sessions: DataFrame) -> DataFrame:
    """Add the ``date`` partition column used to look up sessions.

    It is the session's start date, or null if the session extends past the following day.
    """
    return sessions.withColumn(
        "date",
        F.expr(
            "IF(date(last_start) <= date(first_start) + 1, date(first_start), NULL)"
        ),
    )

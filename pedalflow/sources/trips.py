"""Read and flatten the trip feed.

A *trip* is one row of the feed, which may contain duplicates. A *ride* is the most recently
delivered trip for a ride id, after deduplication.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions import times
from pedalflow.functions.text import trip_file_period
from pedalflow.operators.projection import with_computed
from pedalflow.operators.ranking import latest_per_key
from pedalflow.sources import files
from pedalflow.sources.schemas import TRIP_COLUMNS, TRIP_KEYS, ddl

HAS_RIDER = "user_day_code <> ''"
HAS_ROUTE = "start_station IS NOT NULL AND end_station IS NOT NULL"
LEAVES_STATION = "start_station <> end_station"
ROUTE_KEY = ["start_station", "end_station"]

# Shorter trips are immediate returns; longer ones mean the bike was not being ridden.
PLAUSIBLE_SECONDS = (60, 7_200)
PLAUSIBLE_DURATION = "travel_time BETWEEN {} AND {}".format(*PLAUSIBLE_SECONDS)

# Maps each renamed output column to its name in the source feed.
_SOURCE_COLUMN_NAMES = {
    "ride_id": "_id",
    "start_station": "idunplug_station",
    "end_station": "idplug_station",
    "age": "ageRange",
}
_PROVENANCE = ("ride_id", "resend_id", "source_file", "period")


def normalize_trips(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten raw trips into ``TRIP_COLUMNS`` and ``start_text``, without cleaning any values.

    Preserves the ride id, resend id, source file and period if present, and the ``keep`` columns.
    """
    column_lookup = {name.lower(): name for name in raw.columns}
    renames = {
        column_lookup.get(old.lower(), old): new
        for new, old in _SOURCE_COLUMN_NAMES.items()
    }
    start_text = F.col(column_lookup["unplug_hourtime"])["$date"]
    flattened = raw.withColumnsRenamed(renames)
    flattened = flattened.withColumns(
        {"start_text": start_text, **times.date_parts(start_text)}
    )
    provenance = [name for name in _PROVENANCE if name in flattened.columns]
    return flattened.selectExpr(*TRIP_COLUMNS, "start_text", *provenance, *keep)


def read_trips(
    spark: SparkSession, paths: Sequence[str], with_period: bool = False
) -> DataFrame:
    """Read and flatten trips from JSON Lines files, failing on the first malformed line.

    Returns an empty DataFrame if ``paths`` is empty. To quarantine invalid lines instead of
    failing, use :mod:`pedalflow.loads.feeds`.
    """
    raw = files.read_json(spark, paths, ddl({"_id": "string", **TRIP_KEYS}))
    if with_period:
        raw = raw.withColumn("period", trip_file_period("source_file"))
    return normalize_trips(raw)


def read_trip_months(
    spark: SparkSession,
    folder: str,
    year: int,
    months: Iterable[int] = files.ALL_MONTHS,
    pattern: str = files.TRIP_FILE_PATTERN,
) -> DataFrame:
    """Read flattened trips with their period from a year's monthly files, which must all exist."""
    file_names = files.monthly_file_names(year, months, pattern)
    return read_trips(
        spark, [f"{folder}/{name}" for name in file_names], with_period=True
    )


def with_start(trips: DataFrame) -> DataFrame:
    """Add ``started_at`` and ``ride_date``, both null if the start time is invalid."""
    parsed = with_computed(trips, "started_at", times.parse_start("start_text"))
    return parsed.selectExpr("*", "CAST(started_at AS date) AS ride_date")


def dated_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a valid start time, adding ``started_at`` and ``ride_date``."""
    return with_start(trips).filter("started_at IS NOT NULL")


def distinct_rides(trips: DataFrame) -> DataFrame:
    """Deduplicate trips by ride id, keeping the row from the latest source file."""
    return latest_per_key(trips, ["ride_id"], ["source_file"])


def dated_rides(trips: DataFrame) -> DataFrame:
    """Return rides whose latest row has a valid start, adding ``started_at`` and ``ride_date``."""
    return distinct_rides(with_start(trips)).filter("started_at IS NOT NULL")


def station_events(trips: DataFrame) -> DataFrame:
    """Unpivot dated trips into departure and arrival events: ``station, at, departures, arrivals``.

    A trip without a valid travel time has no arrival event. Events with a null station are dropped.
    """
    ended_at = F.when(
        F.expr("travel_time >= 0"),
        times.plus_seconds("started_at", F.col("travel_time")),
    )
    events = trips.withColumn("ended_at", ended_at).selectExpr(
        """stack(2, start_station, started_at, 1L, 0L, end_station, ended_at, 0L, 1L)
           AS (station, at, departures, arrivals)"""
    )
    return events.filter("station IS NOT NULL AND at IS NOT NULL")

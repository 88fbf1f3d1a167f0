"""Station attribute, history, coverage and proximity reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.geo import to_cartesian
from pedalflow.functions.text import plain_decimal
from pedalflow.functions.times import WEEK, time_bucket
from pedalflow.operators.frequency import sums, value_counts
from pedalflow.operators.runs import find_runs
from pedalflow.operators.slices import with_row_number
from pedalflow.operators.spatial import nearest_neighbours, proximity_groups
from pedalflow.reports.popularity import station_counts
from pedalflow.sources.schemas import COORDINATES
from pedalflow.sources.snapshots import TIME_ORDER, readings
from pedalflow.storage.workspace import materialize

_DETAILS = ("name", "number", "address", "total_bases")


def _latest_details(station_readings: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Return the latest non-null value of each field and the latest valid coordinates per station.

    These fields rarely change, so readings are pre-aggregated to their few distinct combinations
    before the coordinates are parsed.
    """
    variants = station_readings.groupBy("station", *fields, *COORDINATES).agg(
        F.max("recency").alias("recency"),
        F.min("taken_at").alias("first_seen"),
        F.max("taken_at").alias("last_seen"),
        F.count("*").alias("readings"),
    )
    in_range = "abs(latitude) <= 90 AND abs(longitude) <= 180"
    filters = {name: f"{name} IS NOT NULL" for name in fields} | dict.fromkeys(
        COORDINATES, in_range
    )
    latest_values = [
        F.expr(f"max_by({name}, recency) FILTER (WHERE {condition}) AS {name}")
        for name, condition in filters.items()
    ]
    return (
        variants.withColumns({name: plain_decimal(name) for name in COORDINATES})
        .groupBy("station")
        .agg(
            *latest_values,
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            *sums("readings"),
        )
    )


def station_directory(snapshots: DataFrame) -> DataFrame:
    """Return each station's current record, first and last seen times, and reading count."""
    return _latest_details(readings(snapshots, *_DETAILS, *COORDINATES), _DETAILS)


def station_points(snapshots: DataFrame) -> DataFrame:
    """Return the latest valid position of each station that has one, as ``id, point``."""
    positions = _latest_details(
        readings(snapshots, *COORDINATES, keep_repeated_polls=True), ()
    )
    return positions.filter("latitude IS NOT NULL").select(
        F.col("station").alias("id"), to_cartesian(*COORDINATES).alias("point")
    )


def station_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and capacity, with version numbers."""

    def is_unchanged(previous: Column, current: Column) -> Column:
        same_name = current["name"] == previous["name"]
        return same_name & (current["total_bases"] == previous["total_bases"])

    tracked_columns = ["name", "total_bases"]
    week = time_bucket("taken_at", WEEK)
    runs = find_runs(
        readings(snapshots, *tracked_columns).dropna(subset=tracked_columns),
        key=["station"],
        order=TIME_ORDER,
        bucket=week,
        first=tracked_columns,
        last=tracked_columns,
        continues=is_unchanged,
    )
    versions = runs.selectExpr(
        "station", "first.*", "following.taken_at AS valid_to", "length"
    )
    return with_row_number(versions, "station", TIME_ORDER, week, "version").selectExpr(
        "station",
        "int(version) AS version",
        *tracked_columns,
        "taken_at AS valid_from",
        "valid_to",
        "length AS readings",
    )


def station_coverage(trips: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Report whether each station id is in the trip feed, the station feed or both, with counts."""
    feed_counts = value_counts(
        readings(snapshots), F.lit("listed").alias("role"), "station"
    )
    role_counts = (
        station_counts(trips).filter("station IS NOT NULL").unionByName(feed_counts)
    )
    columns = {"start": "departures", "end": "arrivals", "listed": "snapshots"}
    counts = role_counts.groupBy("station").agg(
        *(
            F.expr(f"sum(IF(role = '{role}', rides, 0)) AS {name}")
            for role, name in columns.items()
        )
    )
    status = """CASE WHEN snapshots = 0 THEN 'trips_only'
                     WHEN departures + arrivals = 0 THEN 'feed_only' ELSE 'both' END AS status"""
    return counts.selectExpr("station", status, *columns.values())


def nearest_stations(
    snapshots: DataFrame, k: int = 3, max_metres: int = 1_000
) -> DataFrame:
    """Return ``station, rank, neighbour, metres`` for the ``k`` nearest within ``max_metres``."""
    nearest = nearest_neighbours(station_points(snapshots), k, max_metres)
    return nearest.withColumnRenamed("id", "station")


def walkable_station_groups(
    snapshots: DataFrame, trips: DataFrame, max_metres: int = 200
) -> DataFrame:
    """Return each station that has coordinates, with its proximity group's size and departures."""
    members = materialize(proximity_groups(station_points(snapshots), max_metres))
    departures = value_counts(
        trips, F.col("start_station").alias("id"), name="group_departures"
    )
    groups = (
        members.join(departures, "id", "left")
        .groupBy("group_id")
        .agg(F.count("*").alias("group_size"), *sums("group_departures"))
    )
    return members.join(groups, "group_id").selectExpr("id AS station", *groups.columns)

"""Station bike stock and dock availability reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.times import WEEK, time_bucket, year_month
from pedalflow.operators.asof import asof_join
from pedalflow.operators.frequency import sums
from pedalflow.operators.runs import find_runs
from pedalflow.operators.slices import ROWS_PER_SLICE
from pedalflow.sources.snapshots import TIME_ORDER, readings
from pedalflow.sources.trips import dated_rides, station_events

_STATE_FIELDS = ("activate", "no_available", "dock_bikes", "free_bases")


def station_states(snapshots: DataFrame) -> DataFrame:
    """Return readings with a ``state``: ``out`` of service, else ``empty``/``full``/``normal``."""
    state = """CASE WHEN no_available = 1 OR activate = 0 THEN 'out'
                    WHEN dock_bikes = 0 THEN 'empty'
                    WHEN free_bases = 0 THEN 'full' ELSE 'normal' END"""
    return readings(snapshots, *_STATE_FIELDS).withColumn("state", F.expr(state))


def station_availability(snapshots: DataFrame) -> DataFrame:
    """Return in-service, empty and full reading counts and mean fill rate per station and month."""
    in_service = "activate = 1 AND no_available = 0"
    fill_rate = "IF(dock_bikes BETWEEN 0 AND total_bases, try_divide(dock_bikes, total_bases), NULL)"
    return (
        readings(snapshots, *_STATE_FIELDS, "total_bases")
        .groupBy("station", F.last_day(F.col("taken_at").cast("date")).alias("month"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr(f"count_if({in_service}) AS in_service"),
            F.expr(f"count_if({in_service} AND dock_bikes = 0) AS empty_readings"),
            F.expr(f"count_if({in_service} AND free_bases = 0) AS full_readings"),
            F.expr(f"avg({fill_rate}) FILTER (WHERE {in_service}) AS avg_fill"),
        )
        .withColumn("month", year_month("month"))
    )


def station_shortage_spells(snapshots: DataFrame) -> DataFrame:
    """Return each contiguous interval in which a station was out of service, empty or full."""
    runs = find_runs(
        station_states(snapshots),
        key=["station"],
        order=TIME_ORDER,
        bucket=time_bucket("taken_at", WEEK),
        first=["state"],
        last=["state"],
        continues=lambda previous, current: current["state"] == previous["state"],
    )
    return runs.filter("first.state <> 'normal'").selectExpr(
        "station",
        "first.snapshot_id AS first_snapshot",
        "first.state",
        "first.taken_at AS began_at",
        "following.taken_at AS ended_at",
        "length AS readings",
    )


def stock_at_departure(
    trips: DataFrame, snapshots: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """As-of join each ride to its start station's latest reading at or before departure.

    There is no limit on the age of the matched reading.
    """
    fields = ["name", "dock_bikes", "free_bases"]
    station_readings = readings(snapshots, *fields)
    return asof_join(
        dated_rides(trips).selectExpr(
            "ride_id", "start_station AS station", "started_at"
        ),
        station_readings.select("station", "snapshot_id", "taken_at", *fields),
        key="station",
        event_time="started_at",
        event_id="ride_id",
        state_time="taken_at",
        state_serial="snapshot_id",
        rows_per_slice=rows_per_slice,
    )


def unexplained_stock_changes(trips: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the stock change between consecutive station readings that rides do not explain.

    Readings and ride events are unioned into one timeline, where each reading starts an interval.
    Events are pre-aggregated per second and sort before a reading with the same timestamp.
    """

    def is_ride_event(_: Column, row: Column) -> Column:
        return row["snapshot_id"].isNull()

    events_by_second = station_events(dated_rides(trips)).groupBy("station", "at")
    valid_readings = readings(snapshots, "dock_bikes").filter("dock_bikes >= 0")
    timeline = valid_readings.selectExpr(
        "station",
        "taken_at AS at",
        "snapshot_id",
        "dock_bikes",
        "0 AS departures",
        "0 AS arrivals",
    ).unionByName(
        events_by_second.agg(*sums("departures", "arrivals")), allowMissingColumns=True
    )
    intervals = find_runs(
        timeline,
        key=["station"],
        order=["at", "snapshot_id"],
        bucket=time_bucket("at", WEEK),
        first=["dock_bikes"],
        last=["at"],
        continues=is_ride_event,
        totals=["departures", "arrivals"],
    )
    changes = intervals.selectExpr(
        "station",
        "following.snapshot_id",
        "bigint(following.dock_bikes) - first.dock_bikes AS stock_change",
        "departures",
        "arrivals",
    )
    return changes.filter("stock_change IS NOT NULL").selectExpr(
        "*", "stock_change - arrivals + departures AS unexplained"
    )


def station_capacity_need(trips: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the bikes and docks needed per station and date to meet demand without restocking.

    The running balance starts each day at 0. ``bikes_needed`` is its largest deficit, and
    ``docks_needed`` its full range. ``too_small`` compares that with the station's last known
    ``total_bases``. Events are netted per second first, so a window sorts at most 86,400 rows.
    """
    events_by_second = station_events(dated_rides(trips)).groupBy("station", "at")
    changes = events_by_second.agg(F.expr("sum(arrivals - departures) AS change"))
    group_keys = ["station", "event_date"]
    requirements = (
        changes.selectExpr("*", "date(at) AS event_date")
        .withColumn(
            "balance",
            F.sum("change").over(Window.partitionBy(group_keys).orderBy("at")),
        )
        .groupBy(group_keys)
        .agg(
            F.expr("-least(min(balance), 0) AS bikes_needed"),
            F.expr(
                "greatest(max(balance), 0) - least(min(balance), 0) AS docks_needed"
            ),
        )
    )
    capacities = (
        readings(snapshots, "total_bases", keep_repeated_polls=True)
        .filter("total_bases > 0")
        .groupBy("station", F.expr("CAST(date(taken_at) AS timestamp_ntz) AS sized_on"))
        .agg(
            F.max_by("total_bases", "recency").alias("total_bases"),
            F.lit(0).alias("serial"),
        )
    )
    with_capacity = asof_join(
        requirements.selectExpr("*", "CAST(event_date AS timestamp_ntz) AS midnight"),
        capacities,
        key="station",
        event_time="midnight",
        event_id="event_date",
        state_time="sized_on",
        state_serial="serial",
    )
    too_small = "docks_needed > total_bases AS too_small"
    return with_capacity.selectExpr(*requirements.columns, "total_bases", too_small)

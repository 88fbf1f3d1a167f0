"""Yearly studies, each of which combines several reports into one table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.frequency import sums, value_counts, with_share
from pedalflow.operators.ranking import with_rank
from pedalflow.reports.dayparts import with_daypart
from pedalflow.reports.demand import months_from_days, seasons_from_months
from pedalflow.reports.popularity import (
    station_ranking_order,
    station_counts,
    top_stations,
)


def usage_study(trips: DataFrame) -> DataFrame:
    """Return ``report, daypart, item, rides, measure`` for one year's loaded trips.

    ===========================  ===========  ==================================
    report                       item         measure
    ===========================  ===========  ==================================
    ``user_type``, ``age``       code         fraction of the daypart's rides
    ``daypart``                  daypart      fraction of all rides
    ``top_start``, ``top_end``   station      rank
    ``month``                    month        average rides per day with rides
    ``season``                   season       sum of its monthly averages
    ===========================  ===========  ==================================

    Assumes a single year of trips: dates from other years are counted in the same calendar month.
    """
    months = months_from_days(
        value_counts(trips, F.lit("any").alias("year"), "month", "day")
    )
    seasons = seasons_from_months(months)
    ranked = top_stations(trips)
    reports = [
        _rider_mix(trips),
        ranked.selectExpr(
            "'top_' || role", "'all'", "string(station)", "rides", "double(rank)"
        ),
        months.selectExpr("'month'", "'all'", "month", "rides", "avg_daily_rides"),
        seasons.selectExpr("'season'", "'all'", "season", "rides", "sum_monthly_avg"),
    ]
    return reduce(DataFrame.union, reports)


def _rider_mix(trips: DataFrame) -> DataFrame:
    """Compute ride shares by user type, age and daypart from a single count of the trips."""
    group_counts = value_counts(with_daypart(trips), "daypart", "user_type", "age")
    unpivoted = group_counts.selectExpr(
        """stack(5,
            'user_type', 'all', string(user_type), 'user_type', daypart, string(user_type),
            'age', 'all', string(age), 'age', daypart, string(age),
            'daypart', 'all', daypart) AS (report, daypart, item)""",
        "rides",
    )
    counts = unpivoted.groupBy("report", "daypart", "item").agg(*sums("rides"))
    return with_share(counts, "rides", ["report", "daypart"], "measure")


def station_study(trips: DataFrame, snapshots: DataFrame, year: int) -> DataFrame:
    """Return the name, traffic, ranks and availability of each station in either feed.

    ``name`` is the latest across all years. ``records`` counts the station's snapshot records in
    ``year``, including duplicates; ``out_records`` counts those out of service, and
    ``empty_records`` the rest that have no bikes. A station without departures or arrivals has a
    null rank in that role.
    """
    traffic = with_rank(station_counts(trips), ["role"], station_ranking_order())
    in_year = f"year(taken_at) = {year}"
    offline = "(no_available <=> 1 OR activate <=> 0)"
    fields = (
        f"stations.{key}"
        for key in ("id", "name", "no_available", "activate", "dock_bikes")
    )
    availability = (
        snapshots.selectExpr("taken_at", f"inline(arrays_zip({', '.join(fields)}))")
        .filter("id IS NOT NULL")
        .groupBy(F.col("id").alias("station"), "name")
        .agg(
            F.expr("max(taken_at) AS last_seen"),
            F.expr(f"count_if({in_year}) AS records"),
            F.expr(f"count_if({in_year} AND {offline}) AS out_records"),
            F.expr(
                f"count_if({in_year} AND NOT {offline} AND dock_bikes = 0) AS empty_records"
            ),
        )
    )
    return (
        traffic.unionByName(availability, allowMissingColumns=True)
        .groupBy("station")
        .agg(
            F.expr(
                "max_by(name, struct(last_seen, name)) FILTER (WHERE name IS NOT NULL) AS name"
            ),
            F.expr("sum(IF(role = 'start', rides, 0)) AS departures"),
            F.expr("sum(IF(role = 'end', rides, 0)) AS arrivals"),
            F.expr("max(rank) FILTER (WHERE role = 'start') AS start_rank"),
            F.expr("max(rank) FILTER (WHERE role = 'end') AS end_rank"),
            *sums("records", "out_records", "empty_records"),
        )
    )


def top_stations_with_names(stations: DataFrame, k: int) -> DataFrame:
    """Return ``role, rank, station, name, rides`` for the top ``k`` of a :func:`station_study`."""
    stack_expr = "stack(2, 'start', start_rank, departures, 'end', end_rank, arrivals)"
    unpivoted = stations.selectExpr(
        f"{stack_expr} AS (role, rank, rides)", "station", "name"
    )
    return unpivoted.filter(f"rank <= {k}").select(
        "role", "rank", "station", "name", "rides"
    )

"""Station popularity reports.

A station has two roles, ``start`` and ``end``. Rankings sort by descending ride count, then by
ascending id. Trips with no station are grouped under a null station, which sorts last in a tie.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.times import daypart, year_month
from pedalflow.operators.frequency import sums, value_counts, with_share
from pedalflow.operators.ranking import latest_per_key, with_rank, top_k
from pedalflow.sources.snapshots import TIME_ORDER, listings
from pedalflow.sources.trips import dated_trips, station_events

ROLES = ("start", "end")


def station_ranking_order() -> list[Column]:
    """Return the sort order shared by all station rankings."""
    return [F.desc("rides"), F.asc_nulls_last("station")]


def station_counts(trips: DataFrame, role: str | None = None) -> DataFrame:
    """Count ``rides`` per ``role`` and ``station``, for one role or both in a single scan."""
    if role not in (*ROLES, None):
        raise ValueError(f"role must be one of {ROLES}, not {role!r}")
    roles = ROLES if role is None else (role,)
    stack_args = ", ".join(f"{ROLES.index(name)}, {name}_station" for name in roles)
    unpivoted_df = trips.selectExpr(
        f"stack({len(roles)}, {stack_args}) AS (role, station)"
    )
    counts_df = value_counts(unpivoted_df, "role", "station")
    return counts_df.withColumn("role", F.get(F.lit(list(ROLES)), "role"))


def station_ranking(trips: DataFrame, role: str | None = None) -> DataFrame:
    """Return ``role, rank, station, rides`` for every station, sorted by role and rank."""
    ranking_df = with_rank(
        station_counts(trips, role), ["role"], station_ranking_order()
    )
    return ranking_df.select("role", "rank", "station", "rides").orderBy(
        F.desc("role"), "rank"
    )


def top_stations(trips: DataFrame, role: str | None = None, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of :func:`station_ranking` for each role."""
    top_df = top_k(station_counts(trips, role), ["role"], station_ranking_order(), k)
    # The limit drops no rows. It lets Spark sort this small result without a sampling pass.
    sorted_df = top_df.orderBy(F.desc("role"), "rank").limit(k * len(ROLES))
    return sorted_df.select("role", "rank", "station", "rides")


def with_station_names(ranking_df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the latest known ``name`` for each ``station``, or null, preserving the row count.

    A semi join limits the sort to the records of ranked stations.
    """
    listings_df = listings(snapshots, "name").filter("name IS NOT NULL")
    listings_df = listings_df.join(ranking_df, "station", "left_semi")
    names_df = latest_per_key(listings_df, ["station"], [*TIME_ORDER, "place"]).select(
        "station", "name"
    )
    return ranking_df.join(names_df, "station", "left").select(
        *ranking_df.columns, "name"
    )


def top_end_station_probe(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """Count ``records`` by whether they match the busiest end station (``is_top_station``)."""
    top_station_df = top_stations(trips, "end", k=1)
    counts_df = value_counts(stations, "id", name="records")
    return (
        counts_df.join(F.broadcast(top_station_df), F.expr("id <=> station"), "left")
        .groupBy(F.expr("rank IS NOT NULL AS is_top_station"))
        .agg(*sums("records"))
    )


def top_station_overlap(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return ``station, start_rank, end_rank, in_both`` for each station in either top ``k``."""
    return (
        top_stations(trips, k=k)
        .groupBy("station")
        .agg(
            *(
                F.expr(f"max(rank) FILTER (WHERE role = '{role}') AS {role}_rank")
                for role in ROLES
            ),
            F.expr("count(*) = 2 AS in_both"),
        )
    )


def monthly_top_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` start stations with their previous month's rank and rides."""
    counts_df = value_counts(
        dated_trips(trips.filter("start_station IS NOT NULL")),
        F.trunc("ride_date", "month").alias("first_day"),
        F.col("start_station").alias("station"),
    )
    station_window = Window.partitionBy("station").orderBy("first_day")
    previous_row = F.lag(F.struct("first_day", "rank", "rides")).over(station_window)
    is_previous_month = "last_seen.first_day = add_months(first_day, -1)"
    return (
        with_rank(counts_df, ["first_day"], station_ranking_order())
        .withColumns({"last_seen": previous_row, "ride_month": year_month("first_day")})
        .filter(f"rank <= {k}")
        .selectExpr(
            "ride_month",
            "rank",
            "station",
            "rides",
            f"IF({is_previous_month}, last_seen.rank, NULL) AS previous_rank",
            f"IF({is_previous_month}, last_seen.rides, 0) AS previous_rides",
        )
    )


def station_net_flow(trips: DataFrame) -> DataFrame:
    """Compute departures, arrivals and net bike flow per station and daypart, by event time."""
    return (
        station_events(dated_trips(trips))
        .groupBy("station", daypart(F.hour("at")).alias("daypart"))
        .agg(*sums("departures", "arrivals"))
        .selectExpr("*", "arrivals - departures AS net_bikes")
    )


def dock_usage(trips: DataFrame) -> DataFrame:
    """Count checkouts and returns per dock, with the dock's share of station traffic."""
    events_df = trips.selectExpr(
        """stack(2, start_station, idunplug_base, 1, 0, end_station, idplug_base, 0, 1)
           AS (station, dock, unplugs, plugs)"""
    )
    counts_df = (
        events_df.dropna().groupBy("station", "dock").agg(*sums("unplugs", "plugs"))
    )
    return with_share(counts_df, F.expr("unplugs + plugs"), ["station"])

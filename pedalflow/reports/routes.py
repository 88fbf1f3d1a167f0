"""Route volume, duration and speed reports. A route is an ordered pair of known stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.geo import great_circle_metres
from pedalflow.functions.times import HOUR
from pedalflow.operators.frequency import sums, value_counts, with_share
from pedalflow.operators.quantiles import distribution, quantile
from pedalflow.operators.ranking import top_k
from pedalflow.operators.skew import skew_safe_lookup
from pedalflow.reports.dayparts import with_daypart
from pedalflow.reports.stations import station_points
from pedalflow.sources.trips import (
    HAS_ROUTE,
    LEAVES_STATION,
    PLAUSIBLE_DURATION,
    ROUTE_KEY,
    distinct_rides,
)
from pedalflow.storage.workspace import materialize


def route_matrix(trips: DataFrame) -> DataFrame:
    """Return rides, origin share, reverse rides and median positive duration per route."""
    positive_duration = F.expr("IF(travel_time > 0, travel_time, NULL)")
    durations = distribution(trips.filter(HAS_ROUTE), ROUTE_KEY, positive_duration)
    routes = durations.groupBy(ROUTE_KEY).agg(
        F.sum("weight").alias("rides"), quantile(0.5).alias("median_seconds")
    )
    pair_sum = F.sum("rides").over(
        Window.partitionBy(F.least(*ROUTE_KEY), F.greatest(*ROUTE_KEY))
    )
    return (
        with_share(routes, "rides", ["start_station"], "origin_share")
        .withColumn(
            "reverse_rides", pair_sum - F.expr(f"IF({LEAVES_STATION}, rides, 0)")
        )
        .select(*ROUTE_KEY, "rides", "origin_share", "reverse_rides", "median_seconds")
    )


def top_destinations(trips: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` destinations per start station and daypart, excluding round trips."""
    counts = value_counts(
        with_daypart(trips.filter(LEAVES_STATION)), "daypart", *ROUTE_KEY
    )
    ranked = top_k(
        counts, ["start_station", "daypart"], [F.desc("rides"), "end_station"], k
    )
    return ranked.select("start_station", "daypart", "rank", "end_station", "rides")


def with_route_metres(routes: DataFrame, points: DataFrame) -> DataFrame:
    """Add each route's great-circle distance as ``metres``; null if a station lacks coordinates."""
    for role in ("start", "end"):
        endpoints = points.selectExpr(f"id AS {role}_station", f"point AS {role}_point")
        routes = routes.join(endpoints, f"{role}_station", "left")
    metres = great_circle_metres("start_point", "end_point")
    return routes.withColumn("metres", metres).drop("start_point", "end_point")


def speed_by_rider_group(trips: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return rides, great-circle kilometres and speed per user type and age band.

    Only trips with a plausible duration between two stations with coordinates are included. They
    are pre-aggregated by route before the distance lookup.
    """
    route_totals = (
        trips.filter(f"{PLAUSIBLE_DURATION} AND {LEAVES_STATION}")
        .groupBy("user_type", "age", *ROUTE_KEY)
        .agg(F.count("*").alias("rides"), *sums("travel_time"))
    )
    return (
        with_route_metres(route_totals, materialize(station_points(snapshots)))
        .filter("metres IS NOT NULL")
        .groupBy("user_type", "age")
        .agg(
            *sums("rides", "travel_time"),
            F.expr("sum(rides * metres) / 1000 AS total_km"),
        )
        .selectExpr(
            "user_type",
            "age",
            "rides",
            "total_km",
            f"total_km * {HOUR} / travel_time AS speed_kmh",
        )
    )


def duration_outliers(
    trips: DataFrame, min_rides: int = 8, spreads: float = 3
) -> DataFrame:
    """Flag rides whose duration exceeds ``Q3 + spreads * IQR`` for their route.

    Routes with fewer than ``min_rides`` positive-duration rides have no threshold or outliers.
    """
    valid_rides = distinct_rides(trips).filter(f"{HAS_ROUTE} AND travel_time > 0")
    rides = materialize(valid_rides.select("ride_id", *ROUTE_KEY, "travel_time"))
    thresholds = (
        distribution(rides, ROUTE_KEY, "travel_time")
        .filter(f"total >= {min_rides}")
        .groupBy(ROUTE_KEY)
        .agg(quantile(0.25).alias("q1"), quantile(0.75).alias("q3"))
        .selectExpr(*ROUTE_KEY, f"q3 + {spreads} * (q3 - q1) AS limit_seconds")
    )
    return skew_safe_lookup(rides, materialize(thresholds), ROUTE_KEY).selectExpr(
        *rides.columns,
        "limit_seconds",
        "coalesce(travel_time > limit_seconds, false) AS is_outlier",
    )

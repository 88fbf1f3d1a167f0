"""Approximate reports using sketches and samples, with memory use independent of ride count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.text import trip_file_period
from pedalflow.functions.times import year_month
from pedalflow.operators.frequency import sums, value_counts
from pedalflow.reports.dayparts import with_daypart
from pedalflow.sources.trips import (
    HAS_RIDER,
    HAS_ROUTE,
    ROUTE_KEY,
    dated_trips,
    distinct_rides,
)
from pedalflow.storage.workspace import materialize, materialize_with_metrics

# Matches the 53-bit precision of a double, so each hash bucket maps to a distinct value.
_SAMPLING_BUCKETS = 2**53


def approx_riders_by_station(trips: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Count rides and estimate distinct riders per start station and month, plus an ``all`` total.

    Uses a HyperLogLog sketch with a standard error of about 1.2% by default. Rider keys are scoped
    to a single date, so months share no riders and their estimates can be summed.
    """
    rider_hash = F.xxhash64("ride_date", "user_day_code")
    monthly_df = (
        dated_trips(trips.filter(f"{HAS_RIDER} AND start_station IS NOT NULL"))
        .groupBy(
            F.col("start_station").alias("station"),
            F.last_day("ride_date").alias("month"),
        )
        .agg(
            F.count("*").alias("rides"),
            F.hll_sketch_estimate(F.hll_sketch_agg(rider_hash, precision_bits)).alias(
                "riders"
            ),
        )
    )
    exploded_df = monthly_df.withColumn(
        "ride_month", F.explode(F.array(year_month("month"), F.lit("all")))
    )
    return exploded_df.groupBy("station", "ride_month").agg(
        *sums("rides"), F.expr("sum(least(riders, rides)) AS riders")
    )


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of travel time per daypart and user type.

    Each estimate is an observed value with a relative rank error of at most about ``1 / accuracy``.
    """
    return (
        with_daypart(trips.filter("travel_time IS NOT NULL"))
        .groupBy("daypart", "user_type")
        .agg(
            F.count("*").alias("rides"),
            F.percentile_approx("travel_time", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            "daypart",
            "user_type",
            "rides",
            "at[0] AS p50",
            "at[1] AS p90",
            "at[2] AS p99",
        )
    )


def approx_heavy_routes(trips: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Find heavy-hitter routes that account for at least ``1 / one_in`` of ``total_rides``.

    The first pass finds candidates using a Misra-Gries summary of ``2 * one_in`` counters, which
    has no false negatives. The second pass computes exact counts for those candidates only.
    """
    routes_df = trips.filter(HAS_ROUTE).select(ROUTE_KEY)
    summary_df = routes_df.select(F.struct(ROUTE_KEY).alias("route")).freqItems(
        ["route"], 0.5 / one_in
    )
    candidates_df = summary_df.selectExpr("explode(route_freqItems) AS route").select(
        "route", "route.*"
    )
    counts_df, metrics = materialize_with_metrics(
        value_counts(
            routes_df.join(F.broadcast(candidates_df), ROUTE_KEY, "left"), "route"
        ),
        rides=F.expr("coalesce(sum(rides), 0)"),
    )
    heavy_hitters_df = counts_df.filter(
        f"route IS NOT NULL AND rides * {one_in} >= {metrics['rides']}"
    )
    return heavy_hitters_df.selectExpr(
        "route.*", "rides", f"{metrics['rides']}L AS total_rides"
    )


def stratified_trip_sample(
    trips: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample about ``sample_size`` deduplicated rides per file period and user type.

    Sampling is uniform within each stratum, and smaller strata are kept in full. ``weight`` is the
    inverse inclusion probability. Selection uses a hash of the ride id and the seed, so it is
    deterministic across reruns and independent of input order.
    """
    strata_cols = ["period", "user_type"]
    deduplicated_df = distinct_rides(trips).withColumn(
        "period", trip_file_period("source_file")
    )
    rides_df = materialize(
        deduplicated_df.select("ride_id", *strata_cols, *ROUTE_KEY, "travel_time")
    )
    weights_df = value_counts(rides_df, *strata_cols).selectExpr(
        "period AS of_period",
        "user_type AS of_type",
        f"greatest(rides / {sample_size}, 1D) AS weight",
    )
    hash_fraction = (
        F.pmod(F.xxhash64(F.lit(seed), "ride_id"), _SAMPLING_BUCKETS)
        / _SAMPLING_BUCKETS
    )
    return (
        rides_df.join(
            materialize(weights_df),
            F.expr("period <=> of_period AND user_type <=> of_type"),
        )
        .filter(hash_fraction * F.col("weight") < 1)
        .select(*rides_df.columns, "weight")
    )

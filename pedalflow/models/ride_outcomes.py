"""Predict ride duration and destination. Rides are split by id, and only the test set is scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.models.holdout import held_out
from pedalflow.models.regression import fit_linear
from pedalflow.operators.frequency import sums, value_counts
from pedalflow.operators.ranking import top_k
from pedalflow.operators.skew import skew_safe_lookup
from pedalflow.reports.routes import with_route_metres
from pedalflow.reports.stations import station_points
from pedalflow.sources.trips import (
    HAS_ROUTE,
    PLAUSIBLE_DURATION,
    PLAUSIBLE_SECONDS,
    ROUTE_KEY,
    distinct_rides,
)
from pedalflow.storage.workspace import materialize, materialize_with_metrics

_RIDER_GROUP = "xxhash64(user_type, 'and', age) AS rider_group"
_ROUTE_GROUP_KEY = [*ROUTE_KEY, "rider_group"]
_DISTANCE_TERMS = {
    "log_metres": "ln(coalesce(metres, 0) + 300)",
    "returns_to_start": "start_station = end_station",
    "unlocated": "metres IS NULL",
}

# Pseudo-counts of rides that shrink each estimate towards its prior.
_DURATION_SMOOTHING = 5
_DESTINATION_SMOOTHING = 50
# Weight of a B-to-A ride when scoring the A-to-B route, relative to an A-to-B ride.
_RETURN_WEIGHT = 0.3


def predict_travel_time(trips: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``ride_id, travel_time, predicted`` for held-out rides with a route and a plausible duration.

    The logarithm of the duration is a line in the distance, corrected for the kind of rider and
    then for the route. An unseen rider or route has no correction. Working in logarithms aims at
    the median, which a few very slow rides do not move. Each kind of rider on each route is
    predicted once, however many such rides there are.
    """
    valid_rides = distinct_rides(trips).filter(f"{HAS_ROUTE} AND {PLAUSIBLE_DURATION}")
    rides = materialize(
        valid_rides.selectExpr("ride_id", "travel_time", *ROUTE_KEY, _RIDER_GROUP)
    )
    points = materialize(station_points(snapshots))

    train_groups = rides.filter(~held_out("ride_id")).groupBy(_ROUTE_GROUP_KEY)
    means = train_groups.agg(
        F.count("*").alias("rides"), F.expr("avg(ln(travel_time)) AS observed")
    )
    train_df = materialize(with_route_metres(means, points))
    baseline = fit_linear(train_df, "observed", _DISTANCE_TERMS).predict()

    fitted = train_df.withColumn("estimate", baseline)
    test_df = rides.filter(held_out("ride_id"))
    test_keys = test_df.select(_ROUTE_GROUP_KEY).distinct()
    scored = with_route_metres(test_keys, points).withColumn("estimate", baseline)
    for key in (["rider_group"], ROUTE_KEY):
        residual = (
            f"sum(rides * (observed - estimate)) / (sum(rides) + {_DURATION_SMOOTHING})"
        )
        corrections = materialize(
            fitted.groupBy(key).agg(F.expr(f"{residual} AS correction"))
        )
        fitted = _apply_corrections(fitted, corrections, key)
        scored = _apply_corrections(scored, corrections, key)

    min_seconds, max_seconds = PLAUSIBLE_SECONDS
    predicted = (
        f"least(greatest(exp(estimate), {min_seconds}), {max_seconds}) AS predicted"
    )
    predictions = materialize(scored.selectExpr(*_ROUTE_GROUP_KEY, predicted))
    return skew_safe_lookup(test_df, predictions, _ROUTE_GROUP_KEY).select(
        "ride_id", "travel_time", "predicted"
    )


def _apply_corrections(
    df: DataFrame, corrections: DataFrame, key: Sequence[str]
) -> DataFrame:
    joined = df.join(corrections, list(key), "left")
    corrected = F.expr("estimate + coalesce(correction, 0)")
    return joined.withColumn("estimate", corrected).drop("correction")


def predict_destination(trips: DataFrame, k: int = 3) -> DataFrame:
    """``ride_id, end_station, guesses``: the ``k`` likeliest ends of each held-out ride.

    An end scores by the training rides to it from the same start, less so by those in the opposite
    direction, and a little by its overall popularity. The most popular ends fill any gaps.
    """
    rides = materialize(
        distinct_rides(trips).filter(HAS_ROUTE).select("ride_id", *ROUTE_KEY)
    )
    route_counts, metrics = materialize_with_metrics(
        value_counts(rides.filter(~held_out("ride_id")), *ROUTE_KEY),
        rides=F.sum("rides"),
    )
    arrival_counts = route_counts.groupBy("end_station").agg(
        F.sum("rides").alias("arrivals")
    )
    top_rows = arrival_counts.orderBy(F.desc("arrivals"), "end_station").take(k)
    most_popular = [row.end_station for row in top_rows]

    weighted_counts = route_counts.selectExpr(
        f"""stack(2, start_station, end_station, double(rides),
                     end_station, start_station, rides * {_RETURN_WEIGHT}D)
            AS (start_station, end_station, votes)"""
    )
    score = F.col("votes") + _DESTINATION_SMOOTHING * F.col("arrivals") / F.lit(
        metrics["rides"]
    )
    candidates = (
        weighted_counts.groupBy(ROUTE_KEY)
        .agg(*sums("votes"))
        .join(arrival_counts, "end_station")
    )
    top_by_origin = (
        top_k(candidates, ["start_station"], [score.desc(), "end_station"], k)
        .groupBy("start_station")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(rank, end_station))).end_station AS likeliest"
            )
        )
    )

    fallback = F.lit(most_popular).cast("array<bigint>")
    predictions = F.slice(
        F.array_union(F.coalesce("likeliest", fallback), fallback), 1, k
    )
    scored = skew_safe_lookup(
        rides.filter(held_out("ride_id")), materialize(top_by_origin), ["start_station"]
    )
    return scored.select("ride_id", "end_station", predictions.alias("guesses"))

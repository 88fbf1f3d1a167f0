"""Rider demographics and activity reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.labels import AGE_BANDS, USER_TYPES, age_label, user_type_label
from pedalflow.functions.text import postal_code
from pedalflow.functions.times import is_night
from pedalflow.operators.frequency import sums, value_counts, with_zero_counts
from pedalflow.sources.trips import HAS_RIDER, dated_rides, dated_trips


def rides_by_user_type(trips: DataFrame) -> DataFrame:
    """Return ``user_type, label, rides`` for each user type present, ordered by code."""
    counts = value_counts(trips, "user_type")
    labelled = counts.select(
        "user_type", user_type_label("user_type").alias("label"), "rides"
    )
    return labelled.orderBy(F.asc_nulls_last("user_type"))


def user_type_ratio(
    trips: DataFrame, numerator: int = 3, denominator: int = 2
) -> DataFrame:
    """Return one row with two user types' ride counts (``<label>_rides``) and their ``ratio``."""
    column_names = [f"{USER_TYPES[code]}_rides" for code in (numerator, denominator)]
    counts = trips.selectExpr(
        f"count_if(user_type = {numerator})", f"count_if(user_type = {denominator})"
    )
    return counts.toDF(*column_names).withColumn("ratio", F.try_divide(*column_names))


def rides_by_age(trips: DataFrame) -> DataFrame:
    """Return ``age, label, rides`` ordered by code, including age bands with no rides."""
    counts = with_zero_counts(value_counts(trips, "age"), "age", range(len(AGE_BANDS)))
    labelled = counts.select("age", age_label("age").alias("label"), "rides")
    return labelled.orderBy(F.asc_nulls_last("age"))


def daily_riders(trips: DataFrame) -> DataFrame:
    """Count rides, riders, repeat riders and the maximum rides per rider by date and user type.

    Pre-aggregating by rider gives an exact distinct count without collecting a day's rider codes.
    """
    per_rider = value_counts(
        dated_rides(trips), "ride_date", "user_type", "user_day_code"
    )
    return per_rider.groupBy("ride_date", "user_type").agg(
        *sums("rides"),
        F.expr(f"count_if({HAS_RIDER}) AS riders"),
        F.expr(f"count_if({HAS_RIDER} AND rides > 1) AS repeat_riders"),
        F.expr(f"max(IF({HAS_RIDER}, rides, 0)) AS max_rides"),
    )


def zip_code_profile(trips: DataFrame) -> DataFrame:
    """Return the ride count, night share and most frequent start station per postal code.

    Values that are not five-digit codes are grouped under null.
    """
    per_station = (
        dated_trips(trips)
        .groupBy(postal_code("zip_code").alias("zip_code"), "start_station")
        .agg(
            F.count("*").alias("rides"),
            F.count_if(is_night(F.hour("started_at"))).alias("night"),
        )
    )
    top_station = F.expr(
        "min(struct(-rides, start_station, rides)) FILTER (WHERE start_station IS NOT NULL) AS top"
    )
    return (
        per_station.groupBy("zip_code")
        .agg(*sums("rides", "night"), top_station)
        .selectExpr(
            "zip_code",
            "rides",
            "night / rides AS night_share",
            "top.start_station AS top_station",
            "coalesce(top.rides, 0) AS top_station_rides",
        )
    )

"""Reports on each rider's daily journeys, based on deduplicated rides.

A rider is identified by date and ``user_day_code``, since the code changes daily. Placeholder codes
can cause heavy key skew, so these reports never collect all of a rider's rides in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.times import from_seconds, to_seconds
from pedalflow.operators.runs import find_runs
from pedalflow.operators.slices import ROWS_PER_SLICE
from pedalflow.sources.trips import HAS_RIDER, dated_rides

RIDER_KEY = ["ride_date", "user_day_code"]


def ride_chains(
    trips: DataFrame, max_gap_seconds: int = 600, rides_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Group each rider's consecutive rides into journeys, returning one row per journey.

    A ride continues a journey if it leaves the previous ride's end station within
    ``max_gap_seconds`` after that ride ends.
    """

    def continues_journey(previous_ride: Column, ride: Column) -> Column:
        gap_seconds = ride["starts"] - previous_ride["ends"]
        is_same_station = ride["start_station"] == previous_ride["end_station"]
        return is_same_station & gap_seconds.between(0, max_gap_seconds)

    rides_df = dated_rides(trips).filter(f"{HAS_RIDER} AND travel_time >= 0")
    with_start_seconds_df = rides_df.withColumn("starts", to_seconds("started_at"))
    journeys_df = find_runs(
        with_start_seconds_df.selectExpr("*", "starts + travel_time AS ends"),
        key=RIDER_KEY,
        order=["starts", "ride_id"],
        bucket=None,
        first=["start_station"],
        last=["ends", "end_station"],
        continues=continues_journey,
        totals=["travel_time"],
        rows_per_slice=rides_per_slice,
    )
    return journeys_df.withColumn(
        "started_at", from_seconds("first.starts")
    ).selectExpr(
        "first.ride_id AS first_ride",
        "user_day_code",
        "started_at",
        "first.start_station",
        "last.end_station",
        "length AS legs",
        "travel_time AS riding_seconds",
    )


def return_riders_by_station(trips: DataFrame) -> DataFrame:
    """Count total, repeat and returning riders by their first start station of the day.

    Repeat riders take more than one ride that day. Returning riders are repeat riders whose last
    ride ends at their first start station.
    """
    rider_days_df = (
        dated_rides(trips)
        .filter(HAS_RIDER)
        .groupBy("user_day_code", "ride_date")
        .agg(
            F.expr("count(*) > 1 AS rode_again"),
            F.expr(
                "min(struct(started_at, ride_id, start_station)).start_station AS station"
            ),
            F.expr(
                "max(struct(started_at, ride_id, end_station)).end_station AS last_station"
            ),
        )
    )
    return (
        rider_days_df.filter("station IS NOT NULL")
        .groupBy("station")
        .agg(
            F.expr("count(*) AS riders"),
            F.expr("count_if(rode_again) AS repeat_riders"),
            F.expr(
                "count_if(rode_again AND last_station = station) AS returning_riders"
            ),
        )
        .withColumn("return_share", F.try_divide("returning_riders", "repeat_riders"))
    )

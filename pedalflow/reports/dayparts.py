"""Reports comparing day and night trips.

The daypart is derived only from the two hour digits, so trips with an invalid date are included.
Trips without those digits belong to neither daypart.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.times import DAYPARTS, MINUTE, daypart, hour_of_day
from pedalflow.operators.frequency import value_counts, with_share, with_zero_counts
from pedalflow.operators.independence import chi_square_tests
from pedalflow.operators.projection import with_computed
from pedalflow.operators.quantiles import distribution, quantile


def with_daypart(trips: DataFrame) -> DataFrame:
    """Add a ``daypart`` column and drop trips where it is null."""
    classified_df = with_computed(trips, "daypart", daypart(hour_of_day("hour")))
    return classified_df.filter("daypart IS NOT NULL")


def day_trips(trips: DataFrame) -> DataFrame:
    """Return trips that start between 06:00 and 18:59."""
    return with_daypart(trips).filter("daypart = 'day'").drop("daypart")


def night_trips(trips: DataFrame) -> DataFrame:
    """Return trips that start between 19:00 and 05:59."""
    return with_daypart(trips).filter("daypart = 'night'").drop("daypart")


def ride_count(trips: DataFrame) -> DataFrame:
    """Return a single row with the total count in ``rides``."""
    return value_counts(trips)


def rides_by_daypart(trips: DataFrame) -> DataFrame:
    """Count ``rides`` per ``daypart``, always including both dayparts."""
    counts_df = value_counts(with_daypart(trips), "daypart")
    return with_zero_counts(counts_df, "daypart", DAYPARTS).orderBy("daypart")


def daypart_mix(trips: DataFrame, column: str) -> DataFrame:
    """Count rides by daypart and ``column``, with each value's ``share`` of the daypart."""
    return with_share(
        value_counts(with_daypart(trips), "daypart", column), "rides", ["daypart"]
    )


def duration_by_daypart(trips: DataFrame) -> DataFrame:
    """Compute ride count and mean, exact median, min and max uncleaned travel time per daypart."""
    return (
        distribution(with_daypart(trips), ["daypart"], "travel_time")
        .groupBy("daypart")
        .agg(
            F.sum("weight").alias("rides"),
            F.expr(
                "try_divide(sum(double(value) * weight), max(total)) AS avg_seconds"
            ),
            quantile(0.5).alias("median_seconds"),
            F.min("value").alias("min_seconds"),
            F.max("value").alias("max_seconds"),
        )
    )


def duration_histogram(
    trips: DataFrame, bucket_minutes: int = 5, last_bucket: int = 120
) -> DataFrame:
    """Count rides per daypart and travel time bucket; the last bucket has no upper bound."""
    bucket_expr = f"int(least(travel_time DIV {bucket_minutes * MINUTE} * {bucket_minutes}, {last_bucket}))"
    valid_df = with_daypart(trips.filter("travel_time >= 0"))
    counts_df = value_counts(
        valid_df, "daypart", F.expr(f"{bucket_expr} AS from_minute")
    )
    daypart_window = Window.partitionBy("daypart")
    cumulative_rides = F.sum("rides").over(daypart_window.orderBy("from_minute"))
    return with_share(counts_df, "rides", ["daypart"]).withColumn(
        "cumulative_share", cumulative_rides / F.sum("rides").over(daypart_window)
    )


def daypart_difference_test(trips: DataFrame) -> DataFrame:
    """Run chi-square tests of association between daypart and user type, age band and duration.

    Always returns one row per ``attribute``. Every value, including null, is a category. Durations
    are grouped into five-minute buckets, with a single bucket for two hours or more.
    """
    attributes = {
        "user_type": "user_type",
        "age": "age",
        "duration": f"IF(travel_time >= 0, int(least(travel_time DIV {5 * MINUTE}, 24)), NULL)",
    }
    attribute_cols = (F.expr(f"{expr} AS {name}") for name, expr in attributes.items())
    stack_args = ", ".join(f"'{name}', {name}" for name in attributes)
    contingency_df = (
        value_counts(with_daypart(trips), "daypart", *attribute_cols)
        .selectExpr(
            "*", f"stack({len(attributes)}, {stack_args}) AS (attribute, value)"
        )
        .groupBy("attribute", "value")
        .agg(
            F.expr("sum(IF(daypart = 'day', rides, 0)) AS one"),
            F.expr("sum(IF(daypart = 'night', rides, 0)) AS other"),
        )
    )
    results_df = chi_square_tests(contingency_df, "attribute").withColumnRenamed(
        "total", "rides"
    )
    attribute_name_col = F.explode(F.lit(list(attributes))).alias("attribute")
    attributes_df = trips.sparkSession.range(1, numPartitions=1).select(
        attribute_name_col
    )
    return attributes_df.join(results_df, "attribute", "left").fillna(
        {"rides": 0, "categories": 0}
    )

"""Jobs that compare day and night rides."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.reports import dayparts
from pedalflow.sources import tables
from pedalflow.sources.schemas import TRIP_COLUMNS


def rides_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day and night ride counts."""
    return dayparts.rides_by_daypart(tables.trips(spark, data_dir))


def day_ride_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides that start from 06:00 to 18:59."""
    return dayparts.ride_count(dayparts.day_trips(tables.trips(spark, data_dir)))


def night_ride_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides that start from 19:00 to 05:59."""
    return dayparts.ride_count(dayparts.night_trips(tables.trips(spark, data_dir)))


def split_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened trips labelled as day or night.

    Use ``dayparts.day_trips`` or ``dayparts.night_trips`` to get a single subset.
    """
    return dayparts.with_daypart(tables.trips(spark, data_dir)).selectExpr(
        "daypart", *TRIP_COLUMNS
    )


def user_type_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of user types between day and night."""
    return dayparts.daypart_mix(tables.trips(spark, data_dir), "user_type")


def age_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of age bands between day and night."""
    return dayparts.daypart_mix(tables.trips(spark, data_dir), "age")


def duration_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and range of ride duration by daypart."""
    return dayparts.duration_by_daypart(tables.trips(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of ride duration by daypart, in five-minute buckets."""
    return dayparts.duration_histogram(tables.trips(spark, data_dir))


def daypart_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for day/night differences in user type, age and duration, and report effect sizes."""
    return dayparts.daypart_difference_test(tables.trips(spark, data_dir))

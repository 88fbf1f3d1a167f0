"""Rider demographics and behaviour jobs."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.reports import journeys, riders
from pedalflow.sources import tables


def rides_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per user type and include each type's label."""
    return riders.rides_by_user_type(tables.trips(spark, data_dir))


def employee_occasional_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of employee rides to occasional-user rides."""
    return riders.user_type_ratio(
        tables.trips(spark, data_dir), numerator=3, denominator=2
    )


def rides_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per age band, including bands with no rides."""
    return riders.rides_by_age(tables.trips(spark, data_dir))


def daily_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct riders and ride frequency per date and user type."""
    return riders.daily_riders(tables.trips(spark, data_dir))


def zip_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride count, night share and most frequent start station per postal code."""
    return riders.zip_code_profile(tables.trips(spark, data_dir))


def ride_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain rides into journeys when a rider leaves a station within ten minutes of docking."""
    return journeys.ride_chains(tables.trips(spark, data_dir))


def return_riders_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count riders who start and end their day at the same station."""
    return journeys.return_riders_by_station(tables.trips(spark, data_dir))

"""Jobs for approximate aggregation and sampling."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.reports import estimates
from pedalflow.sources import tables


def approx_riders_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct rider count per start station, by month and overall."""
    return estimates.approx_riders_by_station(tables.trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of ride duration by daypart and user type."""
    return estimates.approx_duration_quantiles(tables.trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.1% of all rides."""
    return estimates.approx_heavy_routes(tables.trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of rides that retains rare user types in every month."""
    return estimates.stratified_trip_sample(tables.trips(spark, data_dir))

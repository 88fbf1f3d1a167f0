"""Route and station network jobs."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.reports import network, routes, tracks
from pedalflow.sources import tables


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, reverse traffic and typical duration per route."""
    return routes.route_matrix(tables.trips(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three destinations per start station and daypart."""
    return routes.top_destinations(tables.trips(spark, data_dir))


def speed_by_rider_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance and straight-line speed per user type and age band."""
    trips = tables.trips(spark, data_dir)
    snapshots = tables.snapshots(spark, data_dir)
    return routes.speed_by_rider_group(trips, snapshots)


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify rides with unusually long durations for their route."""
    return routes.duration_outliers(tables.trips(spark, data_dir))


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's PageRank in the ride graph."""
    return network.station_pagerank(tables.trips(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected stations in the ride graph."""
    return network.station_communities(tables.trips(spark, data_dir))


def fastest_paths_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times from the busiest start station over observed routes."""
    return network.fastest_paths_from_hub(tables.trips(spark, data_dir))


def ride_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute track distance, straight-line distance and speed for rides with a position track."""
    summary_df = tracks.ride_track_summary(tables.trip_lines(spark, data_dir))
    return summary_df.drop("file_name", "raw_line")

"""Station popularity jobs."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.reports import popularity
from pedalflow.sources import tables
from pedalflow.sources.snapshots import first_station


def station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all start stations and all end stations by descending ride count."""
    return popularity.station_ranking(tables.trips(spark, data_dir))


def start_station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all start stations by descending ride count."""
    return popularity.station_ranking(tables.trips(spark, data_dir), "start").drop(
        "role"
    )


def end_station_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all end stations by descending ride count."""
    return popularity.station_ranking(tables.trips(spark, data_dir), "end").drop("role")


def top_start_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` start stations by ride count."""
    return popularity.top_stations(tables.trips(spark, data_dir), "start", k).drop(
        "role"
    )


def top_end_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` end stations by ride count."""
    return popularity.top_stations(tables.trips(spark, data_dir), "end", k).drop("role")


def top_stations_named(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` start stations and end stations, enriched with station names."""
    top_df = popularity.top_stations(tables.trips(spark, data_dir), k=k)
    enriched_df = popularity.with_station_names(
        top_df, tables.snapshots(spark, data_dir)
    )
    return enriched_df.select("role", "rank", "station", "name", "rides")


def top_end_station_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots by whether their first record is the busiest end station."""
    first_stations_df = first_station(tables.snapshots(spark, data_dir))
    return popularity.top_end_station_probe(
        first_stations_df, tables.trips(spark, data_dir)
    )


def top_station_overlap(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Report the overlap between the top ``k`` start stations and top ``k`` end stations."""
    return popularity.top_station_overlap(tables.trips(spark, data_dir), k)


def monthly_top_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each month's top ``k`` start stations with their previous month's rank."""
    return popularity.monthly_top_stations(tables.trips(spark, data_dir), k)


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net bike flow per station and daypart."""
    return popularity.station_net_flow(tables.trips(spark, data_dir))


def dock_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checkouts and returns per dock, with the dock's share of station traffic."""
    return popularity.dock_usage(tables.trips(spark, data_dir))

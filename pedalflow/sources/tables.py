"""Readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.sources.schemas import TABLE_SCHEMAS, ddl
from pedalflow.sources.trips import normalize_trips


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but stream files as they are added to the table's directory."""
    return spark.readStream.schema(ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten every row of the trip feed, including duplicates."""
    return normalize_trips(read_table(spark, data_dir, "raw_trips"))


def resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the rides that were republished later."""
    return normalize_trips(read_table(spark, data_dir, "trip_resends"))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polls of the station feed, each with its array of stations."""
    return read_table(spark, data_dir, "station_snapshots")


def trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived text of the monthly trip files, one row per line."""
    return read_table(spark, data_dir, "trip_lines")


def snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived text of the monthly station files, one row per line."""
    return read_table(spark, data_dir, "snapshot_lines")


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city's temperature and rainfall, one row per date."""
    return read_table(spark, data_dir, "weather_days")


def releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bike release events logged by the docks."""
    return read_table(spark, data_dir, "dock_releases")

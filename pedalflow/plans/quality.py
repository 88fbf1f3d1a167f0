"""Data quality and profiling jobs for the source feeds."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.reports import quality
from pedalflow.sources import tables


def profile_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records containing each JSON key in the raw feeds."""
    return quality.profile_feeds(
        tables.trip_lines(spark, data_dir), tables.snapshot_lines(spark, data_dir)
    )


def invalid_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trip lines that cannot be loaded, with the rejection reason."""
    invalid_df = quality.invalid_trip_records(tables.trip_lines(spark, data_dir))
    return invalid_df.select("line_id", "file_name", "reason", "raw_line")


def invalid_snapshot_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report malformed, empty or incomplete raw snapshot lines, with the reason."""
    return quality.invalid_snapshot_records(
        tables.snapshot_lines(spark, data_dir)
    ).drop("raw_line")


def first_trip_at_time(
    spark: SparkSession, data_dir: str, year: int = 2018, time: str = "18:00:00"
) -> DataFrame:
    """Return the first valid trip in a year's files that starts exactly at ``time``."""
    return quality.first_trip_at_time(tables.trip_lines(spark, data_dir), year, time)


def station_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first station record from each of the first ten snapshots."""
    return quality.station_preview(tables.snapshots(spark, data_dir))


def rides_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late-arriving and undated rides per monthly file."""
    return quality.rides_by_period(tables.trips(spark, data_dir))


def snapshots_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots, station records and distinct stations per monthly file."""
    return quality.snapshots_by_period(tables.snapshots(spark, data_dir))


def trip_quality_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicates and invalid values per monthly file."""
    return quality.trip_quality_by_period(tables.trips(spark, data_dir))


def trip_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact value counts for every column of the normalized trips."""
    return quality.trip_value_counts(tables.trips(spark, data_dir))

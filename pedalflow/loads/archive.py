"""Trip and station archives, partitioned by period to support incremental loads and reloads.

A load overwrites every period present in its input, so pass all the files for those periods.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.text import trip_file_period
from pedalflow.loads.screened import (
    LOADED_POLL_COLUMNS,
    LOADED_TRIP_COLUMNS,
    PeriodTable,
    LoadResult,
)
from pedalflow.sources import files
from pedalflow.sources.snapshot_lines import check_poll_lines
from pedalflow.sources.trip_lines import check_trip_lines

ARCHIVED_TRIP_COLUMNS = {
    **LOADED_TRIP_COLUMNS,
    "split": files.SPLIT_TYPE,
    "position": "bigint",
}


def archive_trip_files(
    spark: SparkSession, paths: Sequence[str], archive_path: str
) -> LoadResult:
    """Archive valid trip lines with their ride id and file position, and return the archive."""
    validated = check_trip_lines(files.read_lines(spark, paths, with_position=True))
    return PeriodTable(spark, archive_path, ARCHIVED_TRIP_COLUMNS).replace_periods(
        validated
    )


def archive_station_files(
    spark: SparkSession, paths: Sequence[str], archive_path: str
) -> LoadResult:
    """Archive every parseable poll with its timestamp and all its stations, and return the archive.

    Use :func:`pedalflow.sources.snapshots.from_polls` to convert it for the station reports.
    """
    validated = check_poll_lines(files.read_lines(spark, paths))
    return PeriodTable(spark, archive_path, LOADED_POLL_COLUMNS).replace_periods(
        validated
    )


def get_latest_rides(archived: DataFrame) -> DataFrame:
    """Return the latest record per ride, by file name then position, with a ``copies`` count.

    Records without a ride id are treated as distinct rides and bypass the shuffle.
    """
    # Partition paths cannot distinguish an empty period from null, so derive it from the file name.
    archived = archived.withColumn("period", trip_file_period("source_file"))
    value_cols = [name for name in LOADED_TRIP_COLUMNS if name != "ride_id"]
    latest = F.max_by(
        F.struct(*value_cols), F.struct("source_file", "split", "position")
    )
    deduplicated = (
        archived.filter("ride_id IS NOT NULL")
        .groupBy(F.xxhash64("ride_id"), "ride_id")
        .agg(latest.alias("last"), F.count("*").alias("copies"))
        .select("ride_id", "last.*", "copies")
    )
    return deduplicated.union(
        archived.filter("ride_id IS NULL").selectExpr("ride_id", *value_cols, "1")
    )

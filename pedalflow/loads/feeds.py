"""Load feed files that may contain invalid lines. Rerunning a load overwrites its output."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.loads.screened import (
    LOADED_POLL_COLUMNS,
    LOADED_STATION_COLUMNS,
    LOADED_TRIP_COLUMNS,
    LoadResult,
    VersionedLoadTable,
)
from pedalflow.operators.frequency import sums, value_counts
from pedalflow.reports.study import top_stations_with_names, station_study, usage_study
from pedalflow.sources import files
from pedalflow.sources.schemas import ddl
from pedalflow.sources.snapshot_lines import check_poll_lines, check_snapshot_lines
from pedalflow.sources.trip_lines import check_trip_lines
from pedalflow.storage.versions import VersionedFolder
from pedalflow.storage.workspace import materialize


class StationStudy(NamedTuple):
    """The stored reports for all stations and for the busiest stations."""

    stations: DataFrame
    top: DataFrame


def load_trip_files(
    spark: SparkSession, paths: Sequence[str], output: str
) -> LoadResult:
    """Load valid trip lines as flattened trips, and quarantine invalid lines."""
    validated = check_trip_lines(files.read_lines(spark, paths))
    return VersionedLoadTable(spark, output, LOADED_TRIP_COLUMNS).replace(validated)


def read_loaded_trips(spark: SparkSession, output: str) -> LoadResult:
    """Read the latest version that :func:`load_trip_files` wrote to ``output``."""
    return VersionedLoadTable(spark, output, LOADED_TRIP_COLUMNS).latest()


def load_trip_year(
    spark: SparkSession,
    folder: str,
    year: int,
    output: str,
    pattern: str = files.TRIP_FILE_PATTERN,
) -> LoadResult:
    """Run :func:`load_trip_files` on a year's twelve monthly files. Fails if one is missing."""
    names = files.monthly_file_names(year, pattern=pattern)
    return load_trip_files(spark, [f"{folder}/{name}" for name in names], output)


def load_station_files(
    spark: SparkSession, paths: Sequence[str], output: str
) -> LoadResult:
    """Load the first station of each parseable snapshot, and quarantine invalid lines."""
    validated = check_snapshot_lines(files.read_lines(spark, paths))
    return VersionedLoadTable(spark, output, LOADED_STATION_COLUMNS).replace(validated)


def run_yearly_report(
    spark: SparkSession,
    folder: str,
    year: int,
    output: str,
    pattern: str = files.TRIP_FILE_PATTERN,
) -> DataFrame:
    """Load a year into ``<output>/trips``, write its study to ``<output>/reports`` and return it.

    The JSON is parsed once; each report reads only the columns it needs from the loaded table.
    """
    trips = load_trip_year(spark, folder, year, f"{output}/trips", pattern).loaded
    return _publish_report(
        usage_study(trips), f"{output}/reports", partition_by=["report"]
    )


def run_station_report(
    spark: SparkSession,
    trip_folder: str,
    station_folder: str,
    year: int,
    k: int,
    output: str,
    pattern: str = files.TRIP_FILE_PATTERN,
) -> StationStudy:
    """Load a year of trips into ``<output>/trips``, then run :func:`report_stations` on them."""
    trips = load_trip_year(spark, trip_folder, year, f"{output}/trips", pattern).loaded
    return report_stations(trips, station_folder, year, k, output)


def report_stations(
    trips: DataFrame, station_folder: str, year: int, k: int, output: str
) -> StationStudy:
    """Load all station files into ``<output>/polls``, quarantining invalid lines. Then write the
    station study to ``<output>/stations``, and the ``k`` busiest with names to ``<output>/top``.
    """
    spark = trips.sparkSession
    validated = check_poll_lines(
        files.read_lines(spark, files.list_monthly_files(spark, station_folder))
    )
    polls = (
        VersionedLoadTable(spark, f"{output}/polls", LOADED_POLL_COLUMNS)
        .replace(validated)
        .loaded
    )
    stations = _publish_report(station_study(trips, polls, year), f"{output}/stations")
    return StationStudy(
        stations, _publish_report(top_stations_with_names(stations, k), f"{output}/top")
    )


def _publish_report(
    report: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    folder = VersionedFolder(report.sparkSession, path, report.schema)
    folder.replace(report, partition_by)
    return folder.latest().select(report.columns)


def load_valid_files(
    spark: SparkSession, paths: Sequence[str], output: str
) -> DataFrame:
    """Load trips only from files with no invalid lines, and return a per-file validation report.

    The report has ``file_name, status, lines, bad_lines, first_bad_line, loaded_rows``. Validated
    lines are staged in the workspace until their file is accepted or rejected.
    """
    validated = check_trip_lines(files.read_lines(spark, paths, with_position=True))
    staged = materialize(
        validated.selectExpr(
            *LOADED_TRIP_COLUMNS, "file_name", "split", "position", "reason"
        )
    )
    file_stats = materialize(_summarize_file_validation(staged))

    accepted = staged.join(file_stats.filter("bad_lines = 0"), "file_name", "left_semi")
    table = VersionedFolder(
        spark, output, ddl({**LOADED_TRIP_COLUMNS, "file_name": "string"})
    )
    table.replace(accepted.selectExpr(*LOADED_TRIP_COLUMNS, "file_name"))

    loaded_counts = value_counts(table.latest(), "file_name", name="loaded_rows")
    return file_stats.join(loaded_counts, "file_name", "left").selectExpr(
        "file_name",
        "IF(bad_lines = 0, 'loaded', 'refused') AS status",
        "lines",
        "bad_lines",
        "first_bad_line",
        "coalesce(loaded_rows, 0) AS loaded_rows",
    )


def _summarize_file_validation(validated: DataFrame) -> DataFrame:
    """Return each file's total and invalid line counts, and its first invalid line number.

    A line number is the position within its split plus the line count of all preceding splits.
    """
    split_stats = validated.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"),
        F.count("reason").alias("bad_lines"),
        F.expr(
            "min(position) FILTER (WHERE reason IS NOT NULL) - min(position) + 1 AS first_bad"
        ),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    return (
        split_stats.withColumn("earlier", cumulative_lines - F.col("lines"))
        .groupBy("file_name")
        .agg(
            *sums("lines", "bad_lines"),
            F.expr("min(earlier + first_bad) AS first_bad_line"),
        )
    )

"""Jobs that write a table to a new workspace directory and return its contents."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pedalflow.functions.times import DATE_PARTS
from pedalflow.loads import archive, feeds, publish
from pedalflow.loads.deliveries import DeliveryTable
from pedalflow.loads.resends import RideTable, StationDayCounts, deduplicate
from pedalflow.sources import files, tables
from pedalflow.sources.schemas import TRIP_COLUMNS
from pedalflow.sources.trips import distinct_rides, with_start
from pedalflow.storage.filesystem import temporary_folder
from pedalflow.storage.workspace import work_folder, workspace


@contextmanager
def _restored_files(lines: DataFrame, **options) -> Iterator[tuple[str, list[str]]]:
    """Restore archived lines to temporary files and yield their directory and paths."""
    spark = lines.sparkSession
    with temporary_folder(spark, workspace(spark), "landing") as folder:
        yield folder, files.restore_files(lines, folder, **options)


def load_trip_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Restore a year's twelve trip files and load their valid lines as flattened trips."""
    file_names = files.monthly_file_names(year)
    with _restored_files(tables.trip_lines(spark, data_dir), names=file_names) as (
        folder,
        _,
    ):
        result = feeds.load_trip_year(spark, folder, year, work_folder(spark, "trips"))
    return result.loaded.selectExpr(*TRIP_COLUMNS, "period")


def load_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the station files and load the first station of each parseable snapshot."""
    with _restored_files(tables.snapshot_lines(spark, data_dir)) as (_, paths):
        return feeds.load_station_files(
            spark, paths, work_folder(spark, "stations")
        ).loaded


def yearly_usage_report(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Run the yearly usage pipeline end to end, from raw trip files to stored reports."""
    file_names = files.monthly_file_names(year)
    with _restored_files(tables.trip_lines(spark, data_dir), names=file_names) as (
        folder,
        _,
    ):
        return feeds.run_yearly_report(spark, folder, year, work_folder(spark, "study"))


def yearly_station_report(
    spark: SparkSession, data_dir: str, year: int = 2018, k: int = 10
) -> DataFrame:
    """Report each station's name, traffic, ranks and availability from both raw feeds."""
    file_names = files.monthly_file_names(year)
    output_dir = work_folder(spark, "station-study")
    with (
        _restored_files(tables.trip_lines(spark, data_dir), names=file_names) as (
            trip_folder,
            _,
        ),
        _restored_files(tables.snapshot_lines(spark, data_dir)) as (station_folder, _),
    ):
        report = feeds.run_station_report(
            spark, trip_folder, station_folder, year, k, output_dir
        )
    return report.stations


def load_station_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the station files and archive all stations from each parseable poll, by period."""
    with _restored_files(tables.snapshot_lines(spark, data_dir)) as (_, paths):
        polls = archive.archive_station_files(
            spark, paths, work_folder(spark, "polls")
        ).loaded
    station_cols = ["id", "name", "number", "address", "longitude", "latitude"]
    status_cols = ["activate", "no_available", "light"]
    occupancy_cols = ["total_bases", "free_bases", "dock_bikes", "reservations_count"]
    records = polls.selectExpr("period", "taken_at", "inline(stations)")
    return records.select(
        "period", "taken_at", *station_cols, *status_cols, *occupancy_cols
    )


def build_ride_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore all trip files, archive by period with ride ids, and return deduplicated rides."""
    with _restored_files(tables.trip_lines(spark, data_dir), keep_order=True) as (
        _,
        paths,
    ):
        archived = archive.archive_trip_files(
            spark, paths, work_folder(spark, "archive")
        ).loaded
    trip_cols = [name for name in TRIP_COLUMNS if name not in DATE_PARTS]
    rides = with_start(archive.get_latest_rides(archived))
    return rides.select("ride_id", "period", "started_at", *trip_cols, "copies")


def strict_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject each trip file as a whole, and report its load status."""
    with _restored_files(tables.trip_lines(spark, data_dir), keep_order=True) as (
        _,
        paths,
    ):
        return feeds.load_valid_files(spark, paths, work_folder(spark, "trips"))


def publish_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trips as a typed, labelled table partitioned by month."""
    trips = tables.trips(spark, data_dir)
    published = publish.publish_trips(trips, work_folder(spark, "published"))
    return published.loaded.drop("source_file")


def incremental_month_load(
    spark: SparkSession, data_dir: str, stop_after: int = 7
) -> DataFrame:
    """Load deliveries incrementally, stop midway, resume, and summarise the table."""
    trips = tables.trips(spark, data_dir)
    path = work_folder(spark, "deliveries")
    DeliveryTable(spark, path).load(trips, max_deliveries=stop_after)
    resumed_table = DeliveryTable(spark, path)
    resumed_table.load(trips)
    return resumed_table.summary()


def deduplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips to one flattened row per ride, with its delivery count."""
    return deduplicate(tables.trips(spark, data_dir))


def merge_trip_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ride table, then upsert corrected and late-arriving rides."""
    rides = RideTable(spark, work_folder(spark, "rides"))
    rides.create(
        distinct_rides(tables.trips(spark, data_dir)).selectExpr(
            "ride_id", *TRIP_COLUMNS
        )
    )
    rides.merge(tables.resends(spark, data_dir))
    return rides.read()


def refresh_station_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily departure counts per station, then refresh incrementally from resent rides."""
    folder = work_folder(spark, "departures")
    rides = RideTable(spark, f"{folder}/rides")
    counts = StationDayCounts(spark, f"{folder}/counts")
    initial_rides = distinct_rides(with_start(tables.trips(spark, data_dir)))
    rides.create(initial_rides.select("ride_id", "ride_date", "start_station"))
    counts.refresh(rides)
    rides.merge(with_start(tables.resends(spark, data_dir)))
    counts.refresh(rides)
    return counts.compared_with(version=0)

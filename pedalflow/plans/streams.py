"""Jobs that backfill a new streaming job from the stored tables and return its output."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.sources import tables
from pedalflow.sources.snapshots import with_station_fields
from pedalflow.storage.workspace import work_folder
from pedalflow.streaming.backfill import backfill, backfill_lines
from pedalflow.streaming.demand import (
    MonthlyDemand,
    StationHourlyFlow,
    WeeklyTopStations,
)
from pedalflow.streaming.ingest import TripIngest
from pedalflow.streaming.sessions import RiderSessions
from pedalflow.streaming.stock import LowStockDemand, StationStatus


def _trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read only the trip columns a job needs, since a backfill copies its input."""
    return tables.trips(spark, data_dir).select("start_text", "source_file", *columns)


def stream_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trip files as they land, and count the loaded and quarantined lines."""
    job = TripIngest(spark, work_folder(spark, "ingest"))
    return backfill_lines(job, tables.trip_lines(spark, data_dir))


def stream_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly demand and daypart report as rides arrive."""
    job = MonthlyDemand(spark, work_folder(spark, "monthly-demand"))
    return backfill(job, [_trips(spark, data_dir)])


def stream_station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly departures and arrivals per station from a stream containing duplicates."""
    job = StationHourlyFlow(spark, work_folder(spark, "hourly-flow"))
    columns = ["ride_id", "travel_time", "start_station", "end_station"]
    return backfill(job, [_trips(spark, data_dir, *columns)])


def stream_weekly_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten start stations over a rolling seven-day window."""
    job = WeeklyTopStations(spark, work_folder(spark, "weekly-top"))
    return backfill(job, [_trips(spark, data_dir, "start_station")])


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each station's latest state."""
    job = StationStatus(spark, work_folder(spark, "status"))
    return backfill(
        job, [with_station_fields(tables.snapshots(spark, data_dir), *job.FIELDS)]
    )


def stream_rider_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the ride stream by rider."""
    job = RiderSessions(spark, work_folder(spark, "sessions"))
    return backfill(job, [_trips(spark, data_dir, "user_day_code", "travel_time")])


def stream_low_stock_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures from a station in the hour after it reports low stock."""
    job = LowStockDemand(spark, work_folder(spark, "low-stock"))
    snapshots = with_station_fields(tables.snapshots(spark, data_dir), *job.FIELDS)
    return backfill(job, [snapshots, _trips(spark, data_dir, "start_station")])

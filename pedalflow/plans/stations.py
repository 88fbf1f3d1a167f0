"""Station metadata and stock level jobs."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.reports import rebalancing, stations, stock
from pedalflow.sources import snapshots as feed
from pedalflow.sources import tables


def first_station_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first station record of every snapshot."""
    return feed.first_station(tables.snapshots(spark, data_dir)).drop("snapshot_id")


def all_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all snapshots into one row per station record."""
    return feed.all_stations(feed.with_file_period(tables.snapshots(spark, data_dir)))


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one current record per station from all snapshots."""
    return stations.station_directory(tables.snapshots(spark, data_dir))


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each station's name and capacity, with validity intervals."""
    return stations.station_history(tables.snapshots(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each station appears in trips only, snapshots only, or both."""
    trips = tables.trips(spark, data_dir)
    snapshots = tables.snapshots(spark, data_dir)
    return stations.station_coverage(trips, snapshots)


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within one kilometre."""
    return stations.nearest_stations(tables.snapshots(spark, data_dir))


def walkable_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stations linked within 200 metres, with departure counts."""
    trips = tables.trips(spark, data_dir)
    snapshots = tables.snapshots(spark, data_dir)
    return stations.walkable_station_groups(snapshots, trips)


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each station was in service, empty or full per month."""
    return stock.station_availability(tables.snapshots(spark, data_dir))


def station_shortage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous intervals in which a station was out of service, empty or full."""
    return stock.station_shortage_spells(tables.snapshots(spark, data_dir))


def stock_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ride with its start station's name and stock as of departure."""
    trips = tables.trips(spark, data_dir)
    snapshots = tables.snapshots(spark, data_dir)
    return stock.stock_at_departure(trips, snapshots)


def unexplained_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock changes between snapshots that do not reconcile with recorded rides."""
    trips = tables.trips(spark, data_dir)
    snapshots = tables.snapshots(spark, data_dir)
    return stock.unexplained_stock_changes(trips, snapshots)


def station_capacity_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily bike and dock requirements with its dock capacity."""
    trips = tables.trips(spark, data_dir)
    snapshots = tables.snapshots(spark, data_dir)
    return stock.station_capacity_need(trips, snapshots)


def plan_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan nightly short-distance bike transfers from surplus to deficit stations."""
    trips = tables.trips(spark, data_dir)
    snapshots = tables.snapshots(spark, data_dir)
    return rebalancing.plan_rebalancing(trips, snapshots)

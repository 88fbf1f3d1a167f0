"""Jobs that analyse ride demand over time."""

from pyspark.sql import DataFrame, SparkSession

from pedalflow.reports import demand
from pedalflow.sources import tables
from pedalflow.sources.schemas import TRIP_COLUMNS


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ride count, service days and average daily rides for each month."""
    return demand.monthly_demand(tables.trips(spark, data_dir))


def seasonal_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's demand score and its percentage of the annual total."""
    return demand.seasonal_demand(tables.trips(spark, data_dir))


def season_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's percentage of annual demand."""
    return demand.season_share(tables.trips(spark, data_dir))


def rides_by_day(spark: SparkSession, data_dir: str, month: int = 3) -> DataFrame:
    """Count rides per day for one month, by default March."""
    return demand.rides_by_day(tables.trips(spark, data_dir), month)


def trips_at_time(
    spark: SparkSession, data_dir: str, time: str = "18:00:00"
) -> DataFrame:
    """Return all trips that start at an exact time of day, by default 18:00:00."""
    return demand.trips_at_time(tables.trips(spark, data_dir), time).selectExpr(
        *TRIP_COLUMNS
    )


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of ride count and mean duration by season, daypart, user type and age band."""
    return demand.demand_cube(tables.trips(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user type's demand profile by weekday and hour."""
    return demand.weekday_hour_profile(tables.trips(spark, data_dir))


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series with moving average, weekly change and year-to-date total."""
    return demand.daily_demand_trend(tables.trips(spark, data_dir))


def rain_effect_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily rides on wet and dry days for each month."""
    trips = tables.trips(spark, data_dir)
    weather = tables.weather(spark, data_dir)
    return demand.rain_effect_by_month(trips, weather)


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent rides for each date."""
    return demand.peak_bikes_in_use(tables.trips(spark, data_dir))


def station_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a station's demand was unusually high or low for that weekday."""
    return demand.station_demand_anomalies(tables.trips(spark, data_dir))

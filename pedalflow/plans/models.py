"""Jobs for model training and inference."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from pedalflow.models import (
    clusters,
    demand,
    empty_stations,
    lost_demand,
    ride_outcomes,
    rider_traits,
)
from pedalflow.sources import tables
from pedalflow.sources.trips import dated_trips


def weather_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the effect of temperature, rain, weekends and the August holidays on daily demand."""
    trips = tables.trips(spark, data_dir)
    weather = tables.weather(spark, data_dir)
    return demand.weather_demand_model(trips, weather)


def forecast_station_demand(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Train on ``year`` and forecast daily station departures for the next January and February."""
    trips = tables.trips(spark, data_dir)
    weather = tables.weather(spark, data_dir)
    end_of_february = date(year + 1, 3, 1) - timedelta(days=1)
    return demand.forecast_station_demand(
        trips, weather, train_year=year, until=end_of_february
    )


def forecast_empty_stations(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Predict each station's probability of being empty in three hours, after the training year."""
    snapshots = tables.snapshots(spark, data_dir)
    return empty_stations.forecast_empty_stations(
        snapshots, train_before=date(year + 1, 1, 1)
    )


def estimate_lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rides lost while each station was empty or out of service, and its adjusted rank."""
    trips = dated_trips(tables.trips(spark, data_dir))
    return _estimate_lost_rides(
        trips.selectExpr("start_station AS station", "started_at AS at"), data_dir
    )


def estimate_lost_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lost demand from the docks' bike release log instead of trip records."""
    releases = tables.releases(spark, data_dir).distinct()
    return _estimate_lost_rides(
        releases.selectExpr("station", "released_at AS at"), data_dir
    )


def _estimate_lost_rides(departures: DataFrame, data_dir: str) -> DataFrame:
    spark = departures.sparkSession
    snapshots = tables.snapshots(spark, data_dir)
    weather = tables.weather(spark, data_dir)
    return lost_demand.estimate_lost_demand(departures, snapshots, weather)


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their hourly departure profiles."""
    return clusters.station_profile_clusters(tables.trips(spark, data_dir))


def predict_travel_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each held-out ride from its route and rider type."""
    trips = tables.trips(spark, data_dir)
    snapshots = tables.snapshots(spark, data_dir)
    return ride_outcomes.predict_travel_time(trips, snapshots)


def predict_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the three most likely destinations for each held-out ride."""
    return ride_outcomes.predict_destination(tables.trips(spark, data_dir))


def infer_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the user type for held-out rides and rides where it is missing."""
    return rider_traits.infer_user_type(tables.trips(spark, data_dir))


def infer_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict age-band probabilities for held-out rides and rides with an undefined age."""
    return rider_traits.infer_age_band(tables.trips(spark, data_dir))

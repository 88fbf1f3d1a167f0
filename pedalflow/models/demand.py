"""Demand regression and forecasting from weather and calendar features."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.times import is_weekend
from pedalflow.models.regression import fit_linear
from pedalflow.operators.frequency import sums
from pedalflow.reports.demand import daily_rides, station_day_counts
from pedalflow.storage.workspace import materialize

_MEASURES = ("temp_c", "rain_mm")
_CALENDAR_TERMS = {
    "weekend": "weekday(ride_date) >= 5",
    "august": "month(ride_date) = 8",
}
_PLAIN_TERMS = {"temp_c": "temp_c", "rain_mm": "rain_mm", **_CALENDAR_TERMS}
# Clip weather features so that a single outlier cannot produce an extreme forecast.
_INDEX_TERMS = {
    "warmth": "least(greatest(temp_c, -10), 35)",
    "wetness": "ln(1 + least(greatest(rain_mm, 0), 50))",
    **_CALENDAR_TERMS,
}

# Half-life of the exponential decay that down-weights older training days.
_HALF_LIFE_DAYS = 180
# Pseudo-count of rides that shrinks a station's weekday and weekend shares to its overall share.
_SMOOTHING = 30


def _clean_weather(weather: DataFrame) -> DataFrame:
    finite = (
        f"IF(abs({name}) < double('infinity'), {name}, NULL) AS {name}"
        for name in _MEASURES
    )
    return weather.selectExpr("obs_date AS ride_date", *finite)


def weather_demand_model(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily rides on weather, weekend and August features.

    Returns ``term, coefficient, days``. Coefficients are null if the features are collinear.
    """
    training_data = daily_rides(trips).join(
        _clean_weather(weather).dropna(), "ride_date"
    )
    fit = fit_linear(training_data, "rides", _PLAIN_TERMS)
    rows = [
        F.struct(
            F.lit(term).alias("term"),
            F.lit(value if fit.unique else None).cast("double").alias("coefficient"),
        )
        for term, value in {"intercept": fit.intercept, **fit.slopes}.items()
    ]
    return trips.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*rows)), F.lit(fit.observations).cast("bigint").alias("days")
    )


def demand_index(days: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the expected citywide rides for each date in ``days`` as ``ride_date, index``.

    The model is fitted on days with positive ``rides``. Missing measurements are imputed with the
    calendar month's mean. Without any weather data, only calendar features are used.
    """
    month_window = Window.partitionBy(F.month("ride_date"))
    imputed_columns = {
        name: F.coalesce(name, F.avg(name).over(month_window), F.lit(default))
        for name, default in zip(_MEASURES, (15.0, 0.0))
    }
    with_weather = days.join(_clean_weather(weather), "ride_date", "left")
    features = materialize(with_weather.withColumns(imputed_columns))
    fit = fit_linear(features.filter("rides > 0"), "ln(rides)", _INDEX_TERMS)
    clipped_log_rides = F.least(F.greatest(fit.predict(), F.lit(-30)), F.lit(30))
    return features.select("ride_date", F.exp(clipped_log_rides).alias("index"))


def forecast_station_demand(
    trips: DataFrame, weather: DataFrame, train_year: int, until: date
) -> DataFrame:
    """Forecast rides per station for each date after ``train_year``, up to and including ``until``.

    Returns ``station, ride_date, actual, predicted``. The forecast is the station's historical
    share of the citywide :func:`demand_index`, with separate weekday and weekend shares. Rides
    after the training year only populate ``actual`` and never leak into the model.
    """
    train_start = date(train_year, 1, 1)
    train_end = date(train_year, 12, 31)
    day = F.col("ride_date")
    counts = materialize(
        station_day_counts(trips).filter(day.between(train_start, until))
    )
    train_counts = counts.filter(day <= train_end)

    calendar = trips.sparkSession.range(1, numPartitions=1).select(
        _explode_date_range(train_start, until)
    )
    city_totals = calendar.join(
        train_counts.groupBy("ride_date").agg(*sums("rides")), "ride_date", "left"
    )
    index = demand_index(city_totals, weather)

    share = F.when(is_weekend(day), F.col("weekend_share")).otherwise(
        F.col("weekday_share")
    )
    return (
        _station_shares(train_counts, index.filter(day <= train_end), train_end)
        .select("*", _explode_date_range(train_end + timedelta(days=1), until))
        .join(index, "ride_date")
        .join(counts, ["station", "ride_date"], "left")
        .withColumn("predicted", F.col("index") * share)
        .selectExpr("station", "ride_date", "coalesce(rides, 0) AS actual", "predicted")
    )


def _explode_date_range(start_date: date, end_date: date) -> Column:
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("ride_date")


def _station_shares(counts: DataFrame, index: DataFrame, as_of_date: date) -> DataFrame:
    """Return each station's rides per unit of index, as ``weekday_share`` and ``weekend_share``."""
    decay_weight = F.pow(
        0.5, F.datediff(F.lit(as_of_date), "ride_date") / _HALF_LIFE_DAYS
    )
    day_types = {
        "weekday": ~is_weekend("ride_date"),
        "weekend": is_weekend("ride_date"),
    }

    def build_weighted_sums(column: str) -> list[Column]:
        return [
            F.sum(F.when(condition, F.col(column) * decay_weight).otherwise(0)).alias(
                day_type
            )
            for day_type, condition in day_types.items()
        ]

    exposure = index.agg(*build_weighted_sums("index")).first()
    overall_share = (F.col("weekday") + F.col("weekend")) / sum(exposure)
    shares = {
        f"{day_type}_share": (F.col(day_type) + _SMOOTHING)
        / (exposure[day_type] + _SMOOTHING / overall_share)
        for day_type in day_types
    }
    return (
        counts.groupBy("station").agg(*build_weighted_sums("rides")).withColumns(shares)
    )

"""Forecast the probability that a station has no bikes.

A station's stock has daily seasonality, with deviations that persist for hours or days. Stock is
forecast as the seasonal component plus the decayed last known residual, and a logistic regression
maps that forecast to the probability that the station is empty.
"""

from datetime import date
from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.times import DAY, HOUR, plus_seconds, to_seconds
from pedalflow.models.regression import fit_linear, fit_logistic
from pedalflow.operators.asof import asof_join
from pedalflow.operators.skew import salted_join
from pedalflow.sources.snapshots import readings
from pedalflow.storage.workspace import materialize, materialize_with_metrics

# Cap stock so that one outlier cannot distort the fit. Higher values are equally far from empty.
_STOCK_CAP = 50
# Pseudo-count of readings that shrinks a station's seasonality towards the citywide mean stock.
_SMOOTHING = 2
_TERMS = {
    "wave": "wave",
    "level": "level",
    "passing": f"deviation * exp(-age / {8 * HOUR})",
    "lingering": f"deviation * exp(-age / {2 * DAY})",
    "lasting": "deviation",
}


def forecast_empty_stations(
    snapshots: DataFrame, train_before: date, horizon_seconds: int = 3 * HOUR
) -> DataFrame:
    """Return ``station, snapshot_id, taken_at, is_empty, probability`` from ``train_before`` on.

    Only readings from in-service stations with a known stock are used. The model is trained on
    those before that date. At prediction time, it uses only the station's readings that are at
    least ``horizon_seconds`` older. With no training data, every probability is 0.5.
    """
    is_train = F.col("taken_at").cast("date") < train_before
    valid_readings, metrics = materialize_with_metrics(
        readings(snapshots, "activate", "no_available", "dock_bikes")
        .filter("activate = 1 AND no_available = 0 AND dock_bikes >= 0")
        .withColumn("stock", F.least("dock_bikes", F.lit(_STOCK_CAP)))
        .select("station", "snapshot_id", "taken_at", "stock"),
        stock=F.coalesce(F.avg(F.when(is_train, F.col("stock"))), F.lit(0.0)),
    )
    lagged = asof_join(
        valid_readings.withColumn(
            "known_by", plus_seconds("taken_at", -horizon_seconds)
        ),
        valid_readings.toDF("station", "last_id", "last_at", "last_stock"),
        key="station",
        event_time="known_by",
        event_id="snapshot_id",
        state_time="last_at",
        state_serial="last_id",
    )
    seasonality = _fit_daily_seasonality(
        valid_readings.filter(is_train), metrics["stock"]
    )
    features_df = (
        salted_join(
            materialize(lagged), seasonality, ["station"], "snapshot_id", "left"
        )
        .fillna({"level": metrics["stock"], "cosine": 0.0, "sine": 0.0})
        .withColumn("wave", _daily_seasonality("taken_at"))
        .withColumn("deviation", F.col("last_stock") - _daily_seasonality("last_at"))
        .withColumn("age", to_seconds("taken_at") - to_seconds("last_at"))
        .fillna({"deviation": 0.0, "age": 0})
    )
    forecast = fit_linear(features_df.filter(is_train), "stock", _TERMS).predict()
    forecast = F.round(
        F.least(F.greatest(forecast, F.lit(-_STOCK_CAP)), F.lit(_STOCK_CAP)), 1
    )
    is_empty = F.col("stock") == 0
    probability = fit_logistic(features_df.filter(is_train), is_empty, forecast)
    return features_df.filter(~is_train).select(
        "station",
        "snapshot_id",
        "taken_at",
        is_empty.alias("is_empty"),
        probability.alias("probability"),
    )


def _daily_phase(time_col: str) -> Column:
    return F.pmod(to_seconds(time_col), DAY) * (2 * pi / DAY)


def _daily_seasonality(time_col: str) -> Column:
    phase = _daily_phase(time_col)
    return (
        F.col("level") + F.col("cosine") * F.cos(phase) + F.col("sine") * F.sin(phase)
    )


def _fit_daily_seasonality(train_df: DataFrame, mean_stock: float) -> DataFrame:
    """Fit ``level, cosine, sine`` for each station using closed-form ridge regression."""
    harmonics = train_df.withColumns(
        {"c": F.cos(_daily_phase("taken_at")), "s": F.sin(_daily_phase("taken_at"))}
    )
    moments = harmonics.groupBy("station").agg(
        F.expr(f"count(*) / (count(*) + {_SMOOTHING}) AS trust"),
        *(F.expr(f"avg({name}) AS {name}") for name in ("c", "s", "stock")),
        *(
            F.expr(f"var_pop({name}) + {_SMOOTHING} / count(*) AS {name * 2}")
            for name in "cs"
        ),
        *(F.expr(f"covar_pop({name}, stock) AS {name}y") for name in "cs"),
        F.expr("covar_pop(c, s) AS cs"),
    )
    coefficients = moments.selectExpr(
        "*",
        "(cy * ss - sy * cs) / (cc * ss - cs * cs) AS cosine",
        "(sy * cc - cy * cs) / (cc * ss - cs * cs) AS sine",
    )
    level = f"trust * (stock - cosine * c - sine * s) + (1 - trust) * {mean_stock!r}D AS level"
    return coefficients.selectExpr("station", level, "cosine", "sine")

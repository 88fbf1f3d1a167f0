"""Estimate the rides lost because a station had no bikes available.

A station is *blocked* from a reading that shows it empty or out of service until the next reading.
Exposure time is weighted by the daily demand index and divided into *strata* by station, hour of
day and weekday/weekend. The estimate has two parts.

* The ratio of blocked to open departure rates is a single citywide value. Rates are compared within
  each stratum and pooled (Mantel and Haenszel, 1959), so neither a station's daily seasonality nor
  station-level noise is mistaken for lost demand.
* The demand rate is estimated per stratum from all its rides and shrunk towards the station rate,
  which is shrunk towards the citywide rate. A station that was never open thus still gets a rate.
"""

from math import exp, sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.times import (
    DAY,
    HOUR,
    WEEK,
    is_weekend,
    time_bucket,
    to_seconds,
)
from pedalflow.models.demand import demand_index
from pedalflow.operators.asof import asof_join
from pedalflow.operators.frequency import sums, value_counts
from pedalflow.operators.ranking import with_rank
from pedalflow.operators.runs import find_runs
from pedalflow.reports.stock import station_states
from pedalflow.sources.snapshots import TIME_ORDER
from pedalflow.storage.workspace import materialize, materialize_with_metrics

_STRATUM_KEY = ["station", "weekend", "hour"]
_Z_95 = 1.96
# Pseudo-counts that shrink station rates towards the city's, and strata towards their station's.
_STATION_SMOOTHING, _CELL_SMOOTHING = 1, 5


class _RateRatio(NamedTuple):
    """Ratio of blocked to open departure rates, with its 95% confidence interval."""

    estimate: float
    low: float
    high: float


def estimate_lost_demand(
    departures: DataFrame,
    snapshots: DataFrame,
    weather: DataFrame,
    max_age_seconds: int = 3 * DAY,
) -> DataFrame:
    """Estimate the rides each station lost while blocked, given each departure's ``station, at``.

    Returns ``station, departures, blocked_share`` (of demand), ``lost_rides`` with its 95%
    confidence interval ``lost_low, lost_high``, ``adjusted_rides``, ``rank`` and ``adjusted_rank``.

    A reading is valid for at most ``max_age_seconds``; time without a valid reading adds no loss.
    The loss is null, and the station is not adjusted, if the station was never polled, or if it was
    blocked but no stratum in the city was observed both blocked and open.
    """
    ride_counts, metrics = materialize_with_metrics(
        value_counts(departures.dropna(subset=["station", "at"]), "station", "at"),
        end=F.max(to_seconds("at")),
    )
    intervals = materialize(
        _state_intervals(snapshots, max_age_seconds, metrics["end"])
    )
    observations = _hourly_exposure(intervals, ride_counts, weather).unionByName(
        _rides_by_state(intervals, ride_counts), allowMissingColumns=True
    )
    strata = materialize(
        observations.groupBy(_STRATUM_KEY).agg(
            *sums("open_time", "blocked_time", "open_rides", "blocked_rides")
        )
    )
    totals = ride_counts.groupBy("station").agg(F.sum("rides").alias("departures"))
    estimates = (
        totals.join(
            _lost_rides_by_station(strata, _pooled_rate_ratio(strata)),
            "station",
            "full",
        )
        .fillna({"departures": 0})
        .selectExpr("*", "departures + coalesce(lost_rides, 0) AS adjusted_rides")
    )
    # Round before ranking so that a fraction of a ride does not reorder stations.
    adjusted_order = [F.round("adjusted_rides").desc(), F.desc("departures"), "station"]
    ranked = with_rank(
        with_rank(estimates, [], adjusted_order, "adjusted_rank"),
        [],
        adjusted_order[1:],
    )
    return ranked.select(*estimates.columns, "rank", "adjusted_rank")


def _state_intervals(
    snapshots: DataFrame, max_age: int, last_departure: int | None
) -> DataFrame:
    """Return each station's blocked and open intervals, with ``since`` and ``until`` in seconds."""

    def continues_run(previous: Column, current: Column) -> Column:
        is_fresh = current["second"] - previous["second"] <= max_age
        return is_fresh & (current["blocked"] == previous["blocked"])

    states = station_states(snapshots).withColumns(
        {
            "blocked": F.expr("state IN ('out', 'empty')"),
            "second": to_seconds("taken_at"),
        }
    )
    runs = find_runs(
        states,
        key=["station"],
        order=TIME_ORDER,
        bucket=time_bucket("taken_at", WEEK),
        first=["blocked", "second"],
        last=["blocked", "second"],
        continues=continues_run,
    )
    next_start = F.coalesce(
        "following.second", F.greatest("last.second", F.lit(last_departure)) + 1
    )
    return runs.select(
        "station",
        *(f"first.{name}" for name in (*TIME_ORDER, "blocked")),
        F.col("first.second").alias("since"),
        F.least(next_start, F.col("last.second") + max_age).alias("until"),
    )


def _hourly_exposure(
    intervals: DataFrame, ride_counts: DataFrame, weather: DataFrame
) -> DataFrame:
    """Split intervals by clock hour into demand-weighted ``open_time`` and ``blocked_time``."""

    def explode_intervals(unit: int) -> DataFrame:
        steps = f"explode(sequence(floor(since / {unit}), floor((until - 1) / {unit}))) AS step"
        exploded = intervals.filter("until > since").selectExpr("*", steps)
        day = f"int(floor(step * {unit} / {DAY}))"
        return exploded.selectExpr("*", f"date_from_unix_date({day}) AS ride_date")

    daily_rides = ride_counts.groupBy(F.expr("date(at) AS ride_date")).agg(
        *sums("rides")
    )
    dates = explode_intervals(DAY).select("ride_date").distinct()
    daily_index = demand_index(dates.join(daily_rides, "ride_date", "left"), weather)
    exposure = (
        f"index * (least(until, (step + 1) * {HOUR}) - greatest(since, step * {HOUR}))"
    )
    return (
        explode_intervals(HOUR)
        .join(daily_index, "ride_date")
        .select(
            "station",
            is_weekend("ride_date").alias("weekend"),
            F.expr("int(pmod(step, 24)) AS hour"),
            F.expr(f"IF(blocked, 0, {exposure}) AS open_time"),
            F.expr(f"IF(blocked, {exposure}, 0) AS blocked_time"),
        )
    )


def _rides_by_state(intervals: DataFrame, ride_counts: DataFrame) -> DataFrame:
    joined = asof_join(
        ride_counts,
        intervals,
        key="station",
        event_time="at",
        event_id="at",
        state_time="taken_at",
        state_serial="snapshot_id",
    )
    return joined.filter(to_seconds("at") < F.col("until")).select(
        "station",
        is_weekend("at").alias("weekend"),
        F.hour("at").alias("hour"),
        F.expr("IF(blocked, 0, rides) AS open_rides"),
        F.expr("IF(blocked, rides, 0) AS blocked_rides"),
    )


def _pooled_rate_ratio(strata: DataFrame) -> _RateRatio | None:
    """Compute the Mantel-Haenszel rate ratio, using the variance of Greenland and Robins (1985)."""
    blocked_share = "try_divide(blocked_time, open_time + blocked_time)"
    observed, expected, variance = strata.selectExpr(
        f"sum(blocked_rides * (1 - {blocked_share})) + 0.5",
        f"sum(open_rides * {blocked_share}) + 0.5",
        f"sum((open_rides + blocked_rides) * {blocked_share} * (1 - {blocked_share})) + 0.5",
    ).first()
    if expected is None or expected < 1:
        return None
    margin = exp(_Z_95 * sqrt(variance / (observed * expected)))
    return _RateRatio(
        *(min(1.0, observed / expected * factor) for factor in (1, 1 / margin, margin))
    )


def _lost_rides_by_station(
    strata: DataFrame, rate_ratio: _RateRatio | None
) -> DataFrame:
    rides = F.col("open_rides") + F.col("blocked_rides")
    exposure = F.col("open_time") + F.col("blocked_time") * (
        rate_ratio.estimate if rate_ratio else 1
    )
    hour_window = Window.partitionBy(_STRATUM_KEY[1:])
    station_window = Window.partitionBy("station")
    rate = F.col("rate")

    def smooth_rate(observed: Column, expected: Column, smoothing: int) -> Column:
        return rate * (observed + smoothing) / (expected + smoothing)

    hour_totals = (F.sum(measure).over(hour_window) for measure in (rides, exposure))
    station_totals = (
        F.sum(measure).over(station_window) for measure in (rides, rate * exposure)
    )
    stations = (
        strata.withColumn("rate", F.try_divide(*hour_totals))
        .withColumn("rate", smooth_rate(*station_totals, _STATION_SMOOTHING))
        .withColumn("rate", smooth_rate(rides, rate * exposure, _CELL_SMOOTHING))
        .groupBy("station")
        .agg(
            F.sum(rate * F.col("blocked_time")).alias("blocked_demand"),
            F.sum(rate * F.expr("open_time + blocked_time")).alias("demand"),
            F.exp(_Z_95 / F.sqrt(F.sum(rides) + _STATION_SMOOTHING)).alias("margin"),
        )
    )

    def estimate_loss(ratio_field: str, factor: Column) -> Column:
        lost_share = F.lit(1 - getattr(rate_ratio, ratio_field) if rate_ratio else None)
        loss = F.round(lost_share * F.col("blocked_demand") * factor, 3)
        return F.when(F.col("blocked_demand") == 0, 0.0).otherwise(loss)

    return stations.select(
        "station",
        F.try_divide("blocked_demand", "demand").alias("blocked_share"),
        estimate_loss("estimate", F.lit(1)).alias("lost_rides"),
        estimate_loss("high", 1 / F.col("margin")).alias("lost_low"),
        estimate_loss("low", F.col("margin")).alias("lost_high"),
    )

"""Test lost demand estimates on simulated data: random arrivals, sparse polls and known losses."""

from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np
import pytest

from pedalflow.models.lost_demand import estimate_lost_demand
from pedalflow.plans import models as jobs
from tests.rows import make_df, make_snapshot, station

STATIONS, DAYS = 12, 84
ALWAYS_EMPTY = 0
NEVER_BLOCKED = 1
NEVER_POLLED = 2


class SimulatedCity(NamedTuple):
    releases: list[dict]
    blocked: np.ndarray
    lost: np.ndarray


def timestamp_at(offset_hours):
    return datetime(2018, 4, 2) + timedelta(hours=float(offset_hours))


def simulate_city(outage_days=()):
    """Simulate stations with their own arrival rate and peak hour, losing 90% while blocked."""
    rng = np.random.default_rng(1)
    hours = np.arange(DAYS * 24)
    seasonality = 1 + 0.9 * np.cos(
        (hours - rng.integers(0, 24, (STATIONS, 1))) * np.pi / 12
    )
    demand = rng.poisson(rng.uniform(0.7, 1.6, (STATIONS, 1)) * seasonality)
    blocked = np.repeat(rng.random((STATIONS, DAYS // 3)) < 0.3, 72, axis=1)
    blocked[ALWAYS_EMPTY], blocked[NEVER_BLOCKED] = True, False
    blocked[:, np.isin(hours // 24, outage_days)] = True
    departures = np.where(blocked, rng.binomial(demand, 0.1), demand) * ~np.isin(
        hours // 24, outage_days
    )
    releases = [
        {"station": int(station_id), "released_at": timestamp_at(hour + rng.random())}
        for station_id, hour in zip(*np.nonzero(departures))
        for _ in range(departures[station_id, hour])
    ]
    return SimulatedCity(releases, blocked, (demand - departures).sum(axis=1))


def estimate(spark, city, reported_empty):
    poll_hours = np.cumsum(np.random.default_rng(2).uniform(1, 7, DAYS * 24))
    polled_ids = [
        station_id for station_id in range(STATIONS) if station_id != NEVER_POLLED
    ]
    snapshots = [
        make_snapshot(
            n,
            [
                station(s, dock_bikes=int(not reported_empty[s, int(hour)]))
                for s in polled_ids
            ],
            timestamp_at(hour),
        )
        for n, hour in enumerate(poll_hours[poll_hours < DAYS * 24])
    ]
    result_df = estimate_lost_demand(
        make_df(spark, "dock_releases", city.releases).withColumnRenamed(
            "released_at", "at"
        ),
        make_df(spark, "station_snapshots", snapshots),
        make_df(spark, "weather_days", []),
    )
    return result_df.toPandas().set_index("station").sort_index()


def test_estimates_recover_simulated_losses_and_improve_ranking(spark):
    city = simulate_city()
    result_pdf = estimate(spark, city, city.blocked)
    regular_pdf = result_pdf[3:]
    true_losses = city.lost[3:]
    assert regular_pdf.lost_rides.sum() == pytest.approx(true_losses.sum(), rel=0.1)
    assert regular_pdf.lost_rides.tolist() == pytest.approx(true_losses, rel=0.25)
    assert (
        (regular_pdf.lost_low < regular_pdf.lost_rides)
        & (regular_pdf.lost_rides < regular_pdf.lost_high)
    ).all()

    assert result_pdf.lost_rides[ALWAYS_EMPTY] == pytest.approx(
        city.lost[ALWAYS_EMPTY], rel=0.35
    )
    assert result_pdf.lost_rides[NEVER_BLOCKED] == 0 and np.isnan(
        result_pdf.lost_rides[NEVER_POLLED]
    )
    true_rank = (result_pdf.departures + city.lost).rank(ascending=False)
    assert (result_pdf.adjusted_rank - true_rank).abs().sum() < (
        result_pdf["rank"] - true_rank
    ).abs().sum()


def test_estimated_loss_is_negligible_when_polls_are_uncorrelated_with_rides(spark):
    city = simulate_city()
    random_empty = np.repeat(
        np.random.default_rng(3).random((STATIONS, DAYS * 2)) < 0.3, 12, axis=1
    )
    result_pdf = estimate(spark, city, random_empty)
    assert result_pdf.lost_rides.sum() < 0.05 * city.lost.sum()
    assert result_pdf.lost_low.sum() < 0.01 * city.lost.sum()


def test_citywide_outage_days_count_as_lost_demand(spark):
    city = simulate_city(outage_days=range(30, 37))
    result_pdf = estimate(spark, city, city.blocked)
    assert result_pdf.lost_rides[NEVER_BLOCKED] == pytest.approx(
        city.lost[NEVER_BLOCKED], rel=0.3
    )


def test_detects_lost_demand_in_sample_dock_releases(spark, sample_dir):
    result_pdf = jobs.estimate_lost_releases(spark, sample_dir).toPandas()
    assert (
        0.02 * result_pdf.departures.sum()
        < result_pdf.lost_low.sum()
        < result_pdf.lost_high.sum()
    )

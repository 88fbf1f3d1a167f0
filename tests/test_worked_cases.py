"""Edge case tests for the extended reports, with hand-calculated expected values."""

from datetime import date, datetime

import pytest

from pedalflow.reports import (
    dayparts,
    demand,
    journeys,
    popularity,
    routes,
    stations,
    stock,
)
from tests import rows
from tests.rows import make_df, make_snapshot, station, make_trip, tuples


def make_hourly_snapshots(spark, *station_lists):
    """Build a DataFrame of hourly snapshots starting at 10:00 on 1 May, numbered from 0."""
    snapshots = [
        make_snapshot(n, records, timestamp_at(10 + n))
        for n, records in enumerate(station_lists)
    ]
    return make_df(spark, "station_snapshots", snapshots)


def timestamp_at(hour):
    return datetime(2018, 5, 1, hour)


def test_cube_distinguishes_subtotals_from_null_codes(spark):
    trips = [make_trip("2018-03-31T18:59:59", seconds=100), make_trip("?")]
    trips += [
        make_trip("2018-04-01T19:00:00", seconds=n, agerange=None) for n in (400, None)
    ]
    cube = tuples(demand.demand_cube(rows.make_trips_df(spark, trips)))
    assert len(cube) == 14 * 2 + 2
    assert cube[:2] == [
        (0, "spring", "night", 1, None, 2, 400),
        (0, "winter", "day", 1, 0, 1, 100),
    ]
    assert [row[:1] + row[4:] for row in cube[-3:]] == [
        (14, 0, 1, 100),
        (14, None, 2, 400),
        (15, None, 3, 250),
    ]


def test_trend_lookback_crosses_year_boundary_but_running_total_resets(spark):
    trips = [make_trip("2018-12-26T23:59:59")] * 7 + [
        make_trip("2019-01-02T00:00:00")
    ] * 14
    trend = {
        row[0]: row[1:]
        for row in demand.daily_demand_trend(rows.make_trips_df(spark, trips)).collect()
    }
    assert len(trend) == 62 and trend[date(2018, 12, 31)] == (0, 1, 0, 7)
    assert trend[date(2019, 1, 1)] == (0, 1, 0, 0)
    assert trend[date(2019, 1, 2)] == (14, 2, 7, 14)
    assert trend[date(2019, 1, 9)] == (0, 0, -14, 14)


def test_flags_anomalies_only_beyond_three_standard_deviations(spark):
    counts = [(1, 1, 40), (2, 8, 3), (3, 8, 4)]
    trips = [
        make_trip(f"2018-05-0{day}T10:00:00", start)
        for start, day, n in counts
        for _ in range(n)
    ]
    assert tuples(
        demand.station_demand_anomalies(rows.make_trips_df(spark, trips))
    ) == [
        (1, date(2018, 5, 1), 40, 0, "high"),
        (1, date(2018, 5, 8), 0, 10, "low"),
        (2, date(2018, 5, 8), 3, 0, "normal"),
        (3, date(2018, 5, 8), 4, 0, "high"),
    ]


def test_round_trip_is_own_reverse_route_and_median_uses_only_positive_durations(spark):
    trips = [make_trip(seconds=n) for n in (100, 201, 0)]
    trips += [make_trip(end=1), make_trip(start=2, end=1, seconds=-1)]
    assert tuples(
        routes.route_matrix(rows.make_trips_df(spark, [*trips, make_trip(end=None)]))
    ) == [
        (1, 1, 1, 0.25, 1, 300),
        (1, 2, 3, 0.75, 1, 150.5),
        (2, 1, 1, 1, 3, None),
    ]


def test_duration_at_route_threshold_is_not_outlier(spark):
    trips = [make_trip(seconds=n) for n in (10, 10, 10, 15, 15, 20, 20, 50, 51)] + [
        make_trip(end=3)
    ]
    flagged = routes.duration_outliers(rows.make_trips_df(spark, trips)).filter(
        "travel_time >= 50"
    )
    assert tuples(flagged, "travel_time", "limit_seconds", "is_outlier") == [
        (50, 50, False),
        (51, 50, True),
        (300, None, False),
    ]


def test_reverted_station_name_creates_new_version_but_missing_data_does_not(spark):
    station_lists = [[station(1, name=name)] for name in ("A", None, "A", "a", "A")]
    assert tuples(
        stations.station_history(
            make_hourly_snapshots(spark, station_lists[0], [], *station_lists[1:])
        )
    ) == [
        (1, 1, "A", 24, timestamp_at(10), timestamp_at(14), 2),
        (1, 2, "a", 24, timestamp_at(14), timestamp_at(15), 1),
        (1, 3, "A", 24, timestamp_at(15), None, 1),
    ]


def test_trip_at_snapshot_time_counts_in_previous_interval(spark):
    trips = [
        make_trip(timestamp_at(10).isoformat()),
        make_trip(timestamp_at(11).isoformat(), _id="twice"),
    ] * 2
    trips += [
        make_trip(timestamp_at(10).isoformat(), 2, 1, n) for n in (3_600, 3_601, -1)
    ]
    snapshots = make_hourly_snapshots(
        spark, *([station(1, dock_bikes=n)] for n in (5, 9, -1, 9))
    )
    changes = stock.unexplained_stock_changes(
        rows.make_trips_df(spark, trips), snapshots
    )
    assert tuples(changes) == [(1, 1, 4, 1, 1, 4), (1, 3, 0, 0, 1, -1)]


def test_out_of_service_overrides_empty_and_last_shortage_is_open_ended(spark):
    states = [{"dock_bikes": 0}] * 2 + [
        {"dock_bikes": 0, "activate": 0},
        {},
        {"free_bases": 0},
    ]
    snapshots = make_hourly_snapshots(
        spark, *([station(1, **state)] for state in states)
    )
    assert tuples(stock.station_shortage_spells(snapshots)) == [
        (1, 0, "empty", timestamp_at(10), timestamp_at(12), 2),
        (1, 2, "out", timestamp_at(12), timestamp_at(13), 1),
        (1, 4, "full", timestamp_at(14), None, 1),
    ]
    assert tuples(stock.station_availability(snapshots)) == [
        (1, "201805", 5, 4, 2, 1, pytest.approx(20 / 96))
    ]


def test_net_flow_assigns_arrivals_to_daypart_by_end_time(spark):
    trips = [make_trip("2018-05-01T18:59:00", seconds=n) for n in (59, 60, -1)]
    assert tuples(popularity.station_net_flow(rows.make_trips_df(spark, trips))) == [
        (1, "day", 3, 0, -3),
        (2, "day", 0, 1, 1),
        (2, "night", 0, 1, 1),
    ]


def test_previous_rank_uses_only_preceding_calendar_month(spark):
    trips = [
        make_trip(f"{month}-05T10:00:00")
        for month in ("2018-10", "2018-12", "2018-12", "2019-01")
    ]
    assert tuples(
        popularity.monthly_top_stations(rows.make_trips_df(spark, trips))
    ) == [
        ("201810", 1, 1, 1, None, 0),
        ("201812", 1, 1, 2, None, 0),
        ("201901", 1, 1, 1, 1, 2),
    ]


def test_histogram_buckets_include_lower_bound_and_last_is_unbounded(spark):
    trips = [make_trip(seconds=n) for n in (-1, None, 299, 300, 7_200, 10**6)]
    histogram = dayparts.duration_histogram(rows.make_trips_df(spark, trips))
    assert tuples(histogram, "from_minute", "rides", "cumulative_share") == [
        (0, 1, 0.25),
        (5, 1, 0.5),
        (120, 2, 1),
    ]


def test_single_round_trip_does_not_count_as_returning_rider(spark):
    trips = [
        make_trip(timestamp_at(8).isoformat()),
        make_trip(timestamp_at(18).isoformat(), 2, 1),
    ]
    trips.append(make_trip(end=1, user_day_code="u2"))
    assert tuples(
        journeys.return_riders_by_station(rows.make_trips_df(spark, trips))
    ) == [(1, 2, 1, 1, 1)]

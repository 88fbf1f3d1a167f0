"""Check the core reports against hand-calculated results for ten trips read from disk."""

import json

import pytest

from pedalflow.operators.frequency import value_counts
from pedalflow.operators.ranking import preview
from pedalflow.reports import dayparts, demand, journeys, popularity, riders
from pedalflow.sources.files import union_periods
from pedalflow.sources.snapshots import all_stations, first_station, read_snapshots
from pedalflow.sources.trips import read_trips
from tests import rows
from tests.rows import station, make_trip, trip_line, tuples, write_lines

TEN_TRIPS = [
    make_trip("2018-01-01T00:00:00.000+0100", 1, 2, 300, user_type=1, agerange=0),
    make_trip("2018-01-01T05:00:00.000+0100", 1, 2, 600, user_type=1, agerange=4),
    make_trip("2018-01-15T06:00:00.000+0100", 2, 1, 900, user_type=3, agerange=5),
    make_trip("2018-03-31T07:00:00.000+0200", 2, 3, 420, user_type=1, agerange=4),
    make_trip("2018-04-01T00:00:00.000+0200", 3, 2, 1800, user_type=2, agerange=3),
    make_trip("2018-07-10T18:00:00.000+0200", 1, 3, 480, user_type=1, agerange=2),
    make_trip("2018-07-10T18:59:59.000+0200", 2, 4, 60, user_type=3, agerange=1),
    make_trip("2018-07-10T19:00:00.000+0200", 3, 1, 720, user_type=1, agerange=4),
    make_trip("2018-10-05T12:00:00.000+0200", 4, 2, 240, user_type=0, agerange=6),
    make_trip("2018-12-31T23:00:00.000+0100", 4, 4, 1200, user_type=1, agerange=5),
]


@pytest.fixture(scope="module")
def trips(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("trips") / "201801_Usage_Bikes.json"
    return read_trips(spark, [write_lines(path, map(trip_line, TEN_TRIPS))])


@pytest.fixture(scope="module")
def snapshots(spark, tmp_path_factory):
    station_lists = [
        [station(n) for n in (1, 2, 3)],
        [station(n, longitude=-13.6) for n in (2, 1, 3)],
        [],
    ]
    lines = [
        json.dumps({"_id": f"2018-12-01T0{hour}:00:00.5", "stations": stations})
        for hour, stations in enumerate(station_lists)
    ]
    path = tmp_path_factory.mktemp("stations") / "Bikes_Stations_201812.json"
    return read_snapshots(spark, [write_lines(path, lines)], with_period=True)


def test_user_types_are_sorted_by_code(trips):
    assert riders.rides_by_user_type(trips).collect() == [
        (0, "undefined", 1),
        (1, "annual", 6),
        (2, "occasional", 1),
        (3, "employee", 2),
    ]


def test_user_type_ratio(trips):
    assert tuples(riders.user_type_ratio(trips)) == [(2, 1, 2.0)]
    assert tuples(riders.user_type_ratio(trips.filter("user_type <> 2"))) == [
        (2, 0, None)
    ]


def test_every_age_band_has_a_row(trips):
    assert [row.rides for row in riders.rides_by_age(trips).collect()] == [
        1,
        1,
        1,
        1,
        3,
        2,
        1,
    ]
    single_band_df = riders.rides_by_age(trips.filter("age = 4"))
    assert [row.rides for row in single_band_df.collect()] == [0, 0, 0, 0, 3, 0, 0]


def test_rankings_sort_by_rides_descending_then_station_id(trips):
    ranking = popularity.station_ranking(trips).select("station", "rides").collect()
    assert ranking == [(1, 3), (2, 3), (3, 2), (4, 2), (2, 4), (1, 2), (3, 2), (4, 2)]
    assert tuples(popularity.top_stations(trips, "end", k=2), "rank", "station") == [
        (1, 2),
        (2, 1),
    ]
    with pytest.raises(ValueError, match="role"):
        popularity.station_counts(trips, "middle")


def test_overlap_includes_unmatched_stations_from_both_rankings(trips):
    overlap_df = popularity.top_station_overlap(trips, k=1)
    assert tuples(overlap_df) == [(1, 1, None, False), (2, None, 1, False)]


def test_daily_average_excludes_days_without_rides(trips):
    averages = dict(tuples(demand.monthly_demand(trips), "label", "avg_daily_rides"))
    assert averages == {"jan": 1.5, "mar": 1, "apr": 1, "jul": 3, "oct": 1, "dec": 1}
    assert tuples(demand.rides_by_day(trips, 1), "day", "rides") == [
        ("01", 2),
        ("15", 1),
    ]


def test_seasonal_demand_sums_monthly_averages(trips):
    assert tuples(demand.seasonal_demand(trips).drop("year")) == [
        ("autumn", 2.0, 23.5),
        ("spring", 1.0, 11.8),
        ("summer", 3.0, 35.3),
        ("winter", 2.5, 29.4),
    ]


def test_season_share_rounds_half_up(spark):
    trips_df = rows.make_trips_df(
        spark,
        [make_trip("2018-01-01T10:00:00")] + [make_trip("2018-04-01T10:00:00")] * 15,
    )
    assert tuples(demand.season_share(trips_df), "share_pct") == [(6.3,), (93.8,)]


def test_trips_at_time_matches_exact_time_not_hour_bucket(trips):
    assert tuples(preview(demand.trips_at_time(trips), 5), "travel_time") == [(480,)]


def test_day_and_night_trips_are_disjoint_and_complete(trips):
    day_df = dayparts.day_trips(trips)
    night_df = dayparts.night_trips(trips)
    assert (
        tuples(dayparts.ride_count(day_df))
        == tuples(dayparts.ride_count(night_df))
        == [(5,)]
    )
    assert tuples(union_periods([day_df, night_df])) == tuples(trips)


def test_daypart_mix_doubles_counts_and_preserves_shares_on_duplicated_input(trips):
    expected = [
        ("day", 0, 1, 0.2),
        ("day", 1, 2, 0.4),
        ("day", 3, 2, 0.4),
        ("night", 1, 4, 0.8),
        ("night", 2, 1, 0.2),
    ]
    assert tuples(dayparts.daypart_mix(trips, "user_type")) == expected
    doubled_df = dayparts.daypart_mix(
        union_periods([trips, trips]).repartition(3), "user_type"
    )
    assert tuples(doubled_df) == [
        (daypart, code, 2 * rides, share) for daypart, code, rides, share in expected
    ]


def test_durations_by_daypart(trips):
    assert tuples(dayparts.duration_by_daypart(trips)) == [
        ("day", 5, 420.0, 420.0, 60, 900),
        ("night", 5, 924.0, 720.0, 300, 1800),
    ]


def test_station_records_preserve_bike_counts_and_parse_string_or_numeric_coordinates(
    snapshots,
):
    assert tuples(
        first_station(snapshots), "id", "dock_bikes", "longitude", "period"
    ) == [
        (1, 10, -13.6, "201812"),
        (2, 10, -13.6, "201812"),
        (None, None, None, "201812"),
    ]
    assert tuples(value_counts(all_stations(snapshots), "id")) == [
        (1, 2),
        (2, 2),
        (3, 2),
    ]


def test_snapshots_join_to_station_ranking(trips, snapshots):
    probe_df = popularity.top_end_station_probe(first_station(snapshots), trips)
    assert tuples(probe_df) == [(False, 2), (True, 1)]
    named_df = popularity.with_station_names(
        popularity.top_stations(trips, "end"), snapshots
    )
    assert dict(tuples(named_df, "station", "name")) == {
        1: "Station 1",
        2: "Station 2",
        3: "Station 3",
        4: None,
    }


def test_ride_chains_allow_gaps_up_to_ten_minutes_and_split_at_midnight(spark):
    rides = [
        make_trip("2018-05-01T10:00:00", 1, 2, 300),
        make_trip("2018-05-01T10:15:00", 2, 3, 300),
        make_trip("2018-05-01T10:30:01", 3, 4, 300),
        make_trip("2018-05-01T23:55:00", 4, 5, 300),
        make_trip("2018-05-02T00:00:00", 5, 6, 300),
    ]
    chains_df = journeys.ride_chains(rows.make_trips_df(spark, rides))
    actual = tuples(chains_df, "start_station", "end_station", "legs")
    assert actual == [(1, 3, 2), (3, 4, 1), (4, 5, 1), (5, 6, 1)]


def test_peak_usage_treats_adjacent_rides_as_disjoint_and_counts_overnight_rides(spark):
    rides = [
        make_trip("2018-05-01T23:00:00", seconds=1800),
        make_trip("2018-05-01T23:30:00", seconds=3600),
        make_trip("2018-05-02T00:10:00", seconds=60),
    ]
    peaks = tuples(
        demand.peak_bikes_in_use(rows.make_trips_df(spark, rides)),
        "peak_bikes",
        "peak_at",
    )
    assert [(bikes, f"{ts:%d %H:%M}") for bikes, ts in peaks] == [
        (1, "01 23:00"),
        (2, "02 00:10"),
    ]

"""Tests for rebalancing, station capacity, ride tracks and the day/night chi-square test."""

import json
from datetime import date
from math import radians, sqrt

import numpy as np
import pandas as pd
import pytest

from pedalflow.operators.independence import chi_square_quantile
from pedalflow.plans import catalog
from pedalflow.reports import dayparts, stock, tracks
from tests import rows
from tests.compare import sql_frame
from tests.rows import (
    make_archive_rows,
    make_df,
    make_snapshot,
    station,
    make_trip,
    trip_line,
    tuples,
)

JOBS = catalog.jobs()
METRES_PER_DEGREE = radians(1) * 6_371_000


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_rebalancing_equals_greedy_nearest_pair_matching(spark, request, data):
    data_dir = request.getfixturevalue(data)
    pairs_pdf = sql_frame(
        """WITH balances AS (
               SELECT ride_date, station, sum(change)::BIGINT AS spare
               FROM (SELECT ride_date, unnest([start_station, end_station]) AS station,
                            unnest([-1, 1]) AS change
                     FROM rides
                     WHERE start_station IN (SELECT station FROM positions)
                       AND end_station IN (SELECT station FROM positions))
               GROUP BY ALL)
           SELECT a.ride_date, a.station, neighbour, a.spare, b.spare AS lacking, round(metres) AS m
           FROM balances a JOIN balances b USING (ride_date)
           JOIN distances d ON d.station = a.station AND neighbour = b.station
           WHERE a.spare > 0 AND b.spare < 0 ORDER BY m, a.station, neighbour""",
        data_dir,
    )
    remaining, moves = {}, []
    for day, source, target, surplus, deficit, metres in pairs_pdf.itertuples(
        index=False
    ):
        bikes = min(
            remaining.setdefault((day, source), surplus),
            remaining.setdefault((day, target), -deficit),
        )
        remaining[day, source] -= bikes
        remaining[day, target] -= bikes
        moves += [(day, source, target, bikes, metres)] * bool(bikes)
    assert moves and not any(remaining.values())
    assert tuples(JOBS["plan_rebalancing"](spark, data_dir)) == sorted(moves)


def test_capacity_uses_net_flow_per_second_and_resets_daily(spark):
    trips = [make_trip("2018-05-01T08:00:00", 1, 2, 60) for _ in range(3)]
    trips += [
        make_trip("2018-05-01T08:01:00", 2, 2, 0),
        make_trip("2018-05-01T23:59:00", 2, 1, 60),
    ]
    snapshots = [
        make_snapshot(1, [station(1, total_bases=2)], "2018-05-01 23:59:59"),
        make_snapshot(
            2, [station(1, total_bases=0), station(2)], "2018-05-02 00:00:00"
        ),
    ]
    capacity_df = stock.station_capacity_need(
        rows.make_trips_df(spark, trips), make_df(spark, "station_snapshots", snapshots)
    )
    assert tuples(capacity_df) == [
        (1, date(2018, 5, 1), 3, 3, 2, True),
        (1, date(2018, 5, 2), 0, 1, 2, False),
        (2, date(2018, 5, 1), 0, 3, None, None),
    ]


def test_track_summary_uses_valid_points_in_time_order(spark):
    def make_point(latitude, second):
        return {"at": [10, latitude], "second": second}

    valid_points = [
        make_point(3, 60),
        make_point(0, 0),
        make_point(1.0, 60),
        make_point(2, 3_600),
    ]
    # These invalid points are synthetic test data.
    invalid_points = [
        None,
        make_point(91, 5),
        make_point(None, 5),
        {"at": [1, 2, 3], "second": 5},
        {"at": [1, 2]},
    ]
    bad_type_points = [
        "x",
        [],
        make_point("1", 5),
        make_point(1, "5"),
        make_point(1, 5.0),
        make_point(1, 2**31),
    ]
    bad_type_points.append({"at": 5, "second": 1})
    input_tracks = [
        valid_points + invalid_points,
        bad_type_points + valid_points,
        [make_point(1, 7)],
        [],
        "[]",
        None,
    ]
    lines = [trip_line(track=track) for track in input_tracks] + [
        trip_line(user_type="x", track=[])
    ]
    lines += [
        trip_line(),
        trip_line(track=[make_point(0, -(2**31)), make_point(0, 2**31 - 1)]),
    ]
    result_df = tracks.ride_track_summary(
        make_df(spark, "trip_lines", make_archive_rows(lines))
    )
    expected_metrics = (
        4,
        6 * METRES_PER_DEGREE,
        2 * METRES_PER_DEGREE,
        3_600,
        6 * METRES_PER_DEGREE / 1_000,
    )
    assert tuples(result_df.drop("file_name", "raw_line")) == [
        pytest.approx((0, *expected_metrics)),
        pytest.approx((1, *expected_metrics)),
        (2, 1, 0, 0, 0, None),
        (3, 0, None, None, None, None),
        (8, 2, 0, 0, 2**32 - 1, 0),
    ]


def test_track_summary_covers_all_sample_tracks(spark, sample_dir):
    lines_pdf = sql_frame(
        "SELECT line_id, raw_line FROM checked_lines WHERE reason IS NULL", sample_dir
    )
    tracks_pdf = lines_pdf[
        [isinstance(json.loads(line).get("track"), list) for line in lines_pdf.raw_line]
    ]
    result_pdf = JOBS["ride_track_summary"](spark, sample_dir).toPandas()
    assert len(tracks_pdf) and sorted(result_pdf.line_id) == sorted(tracks_pdf.line_id)
    assert not (result_pdf.path_metres < result_pdf.direct_metres - 1e-6).any()


@pytest.mark.parametrize(
    "freedom, value",
    [(1, 3.841459), (2, 5.991465), (25, 37.652484), (1000, 1074.679449)],
)
def test_chi_square_critical_values_match_reference_tables(freedom, value):
    assert chi_square_quantile(0.95, freedom) == pytest.approx(value, abs=1e-6)


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_daypart_difference_matches_pearson_chi_square(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips_pdf = sql_frame(
        """SELECT daypart, user_type, age,
                  CASE WHEN travel_time >= 0 THEN least(travel_time // 300, 24) END AS duration
           FROM trips WHERE daypart IS NOT NULL""",
        data_dir,
    )
    for attribute, *actual in JOBS["daypart_difference_test"](
        spark, data_dir
    ).collect():
        observed = pd.crosstab(
            trips_pdf[attribute].astype(str), trips_pdf.daypart
        ).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(trips_pdf)
        statistic = ((observed - expected) ** 2 / expected).sum()
        assert actual[:4] == pytest.approx(
            [len(trips_pdf), len(observed), statistic, sqrt(statistic / len(trips_pdf))]
        )
        assert actual[4] == (statistic > chi_square_quantile(0.95, len(observed) - 1))


def test_daypart_difference_requires_both_dayparts_and_two_categories(spark):
    day_trip = make_trip("2018-01-01T12:00:00", agerange=1)
    night_trip = make_trip("2018-01-01T23:00:00", agerange=2)
    null_stats = (None, None, None)
    assert tuples(
        dayparts.daypart_difference_test(
            rows.make_trips_df(spark, [day_trip, night_trip] * 2)
        )
    ) == [
        ("age", 4, 2, 4.0, 1.0, True),
        ("duration", 4, 1, *null_stats),
        ("user_type", 4, 1, *null_stats),
    ]
    day_only_df = dayparts.daypart_difference_test(
        rows.make_trips_df(spark, [day_trip, make_trip()])
    )
    assert tuples(day_only_df)[0] == ("age", 2, 2, *null_stats)

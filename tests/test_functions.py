"""Tests for column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pedalflow.functions import geo, labels, text, times
from pedalflow.functions.json_text import parse_object


def assert_expression_results(spark, column_fn, cases, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    assert dict(input_df.select("value", column_fn("value")).collect()) == cases


def test_parse_start_ignores_timezone_and_rejects_invalid_timestamps(spark):
    cases = {
        "2018-01-01T00:00:00.000+0100": datetime(2018, 1, 1),
        "2018-03-25 02:30:00Z": datetime(2018, 3, 25, 2, 30),
        "2020-02-29?23:59:59": datetime(2020, 2, 29, 23, 59, 59),
        "2018-02-30T10:00:00": None,
        "2018-01-01T24:00:00": None,
        "0000-01-01T10:00:00": None,
        "2018-01-01T10:00": None,
        "01/02/2018 10:00:00": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, times.parse_start, cases)


def test_daypart_covers_all_hours_with_inclusive_day_bounds(spark):
    cases = {
        f"{hour:02d}:00:00": "day" if 6 <= hour <= 18 else "night" for hour in range(24)
    }
    cases |= {
        "24": "day",
        "5": None,
        " 5:00": None,
        "+5:00": None,
        "０５": None,
        None: None,
    }
    assert_expression_results(
        spark, lambda time_col: times.daypart(times.hour_of_day(time_col)), cases
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    cases = {
        datetime(2018, 3, 25, 1, 30): datetime(2018, 3, 25, 2),
        datetime(2018, 10, 28, 2, 59, 59): datetime(2018, 10, 28, 3),
        datetime(1969, 12, 31, 22, 1): datetime(1969, 12, 31, 23),
    }

    def next_hour(timestamp_col):
        return times.hour_start(times.plus_seconds(timestamp_col, times.HOUR))

    assert_expression_results(spark, next_hour, cases, "timestamp_ntz")


def test_unknown_codes_have_null_labels(spark):
    assert_expression_results(
        spark, labels.user_type_label, {0: "undefined", 3: "employee", 4: None}, "int"
    )
    assert_expression_results(
        spark, labels.age_label, {1: "0-16", 6: "over 65", -1: None, None: None}, "int"
    )
    assert_expression_results(
        spark, labels.month_label, {"01": "jan", "12": "dec", "00": None, "x": None}
    )
    assert_expression_results(
        spark,
        labels.season,
        {"03": "winter", "04": "spring", "12": "autumn", "13": None},
    )


def test_plain_decimal_rejects_other_number_formats(spark):
    invalid_cases = dict.fromkeys(["3,7", "1e2", ".5", "5.", "NaN", "5\n", "", None])
    assert_expression_results(
        spark, text.plain_decimal, {" -3.70 ": -3.7, "+4": 4.0, **invalid_cases}
    )


def test_extracts_period_from_file_name(spark):
    assert_expression_results(
        spark, text.trip_file_period, {"201805_Usage_Bikes.json": "201805", "x": "x"}
    )
    cases = {
        "Docks_201807.json": "201807",
        "1201807.json": "201807",
        "201807.json.gz": None,
    }
    assert_expression_results(spark, text.station_file_period, cases)


def test_parse_object_requires_single_json_object_matching_schema(spark):
    # Synthetic lines, deliberately malformed.
    invalid = [
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '{"a":1} x',
        '[{"a":1}]',
        '{"a":',
    ]
    invalid += [
        "{'a':1}",
        '{"a":"1"}',
        '{"b":NaN}',
        '{"b":"\t"}',
        "null",
        "5",
        " ",
        "",
        None,
    ]
    cases = {' {"a":1} ': (1,), '{"a":1,"a":2}': (2,), '{"A":1}': (None,)}
    cases |= dict.fromkeys(invalid)
    assert_expression_results(spark, lambda line: parse_object(line, "a int"), cases)


@pytest.mark.parametrize(
    "one, other, degrees",
    [((0, 0), (0, 90), 90), ((0, 179.5), (0, -179.5), 1), ((90, 5), (-90, 7), 180)],
)
def test_great_circle_distance_matches_arc_length(spark, one, other, degrees):
    points = [
        geo.to_cartesian(*map(F.lit, coordinates)) for coordinates in (one, other)
    ]
    metres = spark.range(1).select(geo.great_circle_metres(*points)).first()[0]
    assert metres == pytest.approx(math.radians(degrees) * geo.EARTH_RADIUS_METRES)

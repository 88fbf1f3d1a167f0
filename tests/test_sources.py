"""Tests for reading and validating the source feeds. The corrupted lines are synthetic."""

import json
import random
import re
from datetime import datetime
from unittest.mock import ANY

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from pedalflow.functions.json_text import keep_first_array_item
from pedalflow.sources import files
from pedalflow.sources.schemas import (
    COORDINATES,
    STATION_COLUMNS,
    STATION_KEYS,
    TRIP_COLUMNS,
    TRIP_KEYS,
)
from pedalflow.sources.snapshot_lines import check_poll_lines, check_snapshot_lines
from pedalflow.sources.snapshots import read_snapshots, readings
from pedalflow.sources.trip_lines import check_trip_lines
from pedalflow.sources.trips import dated_rides, read_trip_months, read_trips
from tests import rows
from tests.rows import (
    make_archive_rows,
    make_df,
    make_snapshot,
    station,
    make_trip,
    trip_line,
    tuples,
    write_lines,
)


def test_read_trip_months_reads_only_requested_year(spark, tmp_path):
    for name in [
        "201801_Rides.json",
        "201802_Rides.json/part-0.txt",
        "201901_Rides.json",
    ]:
        write_lines(tmp_path / name, [trip_line()])
    trips_df = read_trip_months(
        spark, str(tmp_path), 2018, [1, 2], pattern="{period}_Rides.json"
    )
    assert tuples(trips_df, "period", "month") == [("201801", "01"), ("201802", "01")]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_trip_months(spark, str(tmp_path), 2018, pattern="{period}_Rides.json")


def test_empty_path_list_returns_empty_dataframe_with_schema(spark):
    trips_df = read_trips(spark, [], with_period=True)
    assert trips_df.count() == read_snapshots(spark, [], with_period=True).count() == 0
    assert trips_df.dtypes[: len(TRIP_COLUMNS)] == list(TRIP_COLUMNS.items())


@pytest.mark.parametrize("read", [read_trips, read_snapshots])
@pytest.mark.parametrize(
    "bad", ['{"_id": "a', '{"_id": "a"}{"_id": "b"}', '{"_id": "a"} junk', ""]
)
def test_readers_fail_on_malformed_line(spark, tmp_path, read, bad):
    path = write_lines(tmp_path / "201801_Usage_Bikes.json", [trip_line(), bad])
    with pytest.raises(
        SparkRuntimeException, match="unreadable line in 201801_Usage_Bikes.json"
    ):
        read(spark, [path]).count()


def test_rejects_lines_that_break_out_of_json_wrapper(spark):
    line = trip_line()
    suffixes = [
        '],"x":[1',
        '],"whole":true} junk',
        f'],"items":[{line}',
        ",{}",
        ",null",
        "]}",
        ",",
    ]
    lines = [line + suffix for suffix in suffixes] + [
        f"null,{line}",
        f"\ufeff{line}",
        f" {line}\r",
    ]
    checked_df = check_trip_lines(
        make_df(spark, "trip_lines", make_archive_rows(lines))
    )
    reasons = [reason for _, reason in tuples(checked_df, "line_id", "reason")]
    assert reasons == ["malformed_json"] * 8 + [None] * 2


def test_string_fields_preserve_numeric_literals_and_ride_id_requires_string(spark):
    cases = [
        ("1.50", "1.50", None),
        ("1e3", "1e3", None),
        ("-0", "-0", None),
        ("true", "true", None),
        ("null", None, None),
        ('"1.5"', "1.5", "1.5"),
        ('"=12"', "=12", "=12"),
        ('["=a"]', '["=a"]', None),
    ]
    lines = [
        f'{{{prefix}{trip_line()[1:-1]}, "zip_code": {literal}, "_id": {literal}}}'
        for prefix in ("", '"unplug_hourTime": [{"$date": 1, "$date": 2}], ')
        for literal, *_ in cases
    ]
    valid_df = check_trip_lines(
        make_df(spark, "trip_lines", make_archive_rows(lines))
    ).filter("reason IS NULL")
    actual = tuples(valid_df, "line_id", "zip_code", "ride_id")
    assert [row[1:] for row in actual] == [case[1:] for case in cases] * 2


def test_duplicate_nested_key_with_type_mismatch_is_not_malformed_json(spark):
    line = trip_line(user_type="x").replace('{"$date"', '{"$date": 1, "$date"')
    assert tuples(
        check_trip_lines(make_df(spark, "trip_lines", make_archive_rows([line]))),
        "reason",
    ) == [("bad_type",)]
    line = f'{{"stations":[{json.dumps(station(1))},{{"id":2,"id":3,"light":"x"}}]}}'
    checked_df = check_snapshot_lines(
        make_df(spark, "snapshot_lines", make_archive_rows([line]))
    )
    assert tuples(checked_df, "id", "name", "reason") == [(1, "Station 1", None)]


def test_restored_files_round_trip(spark, tmp_path):
    names = [
        "201801_Usage_Bikes.json",
        "a b+c%20:{x}[1]*.json",
        "_x.json",
        "up/../ñ",
        "part-1",
    ]
    lines = [
        row for name in names for row in make_archive_rows(["é", "", " a\t", "é"], name)
    ]
    paths = files.restore_files(
        make_df(spark, "trip_lines", lines).repartition(3), str(tmp_path)
    )
    expected = sorted((row["file_name"], row["raw_line"]) for row in lines)
    assert tuples(files.read_lines(spark, paths)) == expected


def _reject_json_constant(constant):
    raise ValueError(constant)


def expected_rejection_reason(line):
    """Return a trip line's rejection reason, or None if valid, using Python's JSON parser."""
    try:
        document = json.loads(line, parse_constant=_reject_json_constant)
    except ValueError:
        return "malformed_json"
    if not isinstance(document, dict):
        return "malformed_json"
    if not document.keys() >= TRIP_KEYS.keys():
        return "missing_key"
    for key, dtype in TRIP_KEYS.items():
        limit = {"int": 2**31, "bigint": 2**63}.get(dtype)
        value = document[key]
        if (
            limit
            and value is not None
            and not (type(value) is int and -limit <= value < limit)
        ):
            return "bad_type"
    try:
        text = document["unplug_hourTime"]["$date"]
        match = re.match(
            r"(\d{4})-(\d\d)-(\d\d).(\d\d):(\d\d):(\d\d)", text, re.ASCII | re.DOTALL
        )
        datetime(*map(int, match.groups()))
    except (AttributeError, KeyError, TypeError, ValueError):
        return "bad_time"
    return None


def maybe_add_duplicate_key(rng, line, member):
    return rng.choice(
        [line, line, f"{{{member}, {line[1:]}", f"{line[:-1]}, {member}}}"]
    )


def corrupt_line(rng, line):
    for _ in range(rng.choice([0, 1, 1, 2])):
        index = rng.randrange(len(line) + 1)
        noise = rng.choice([*"{}[],:\"'\\\t -+.0e", ""])
        line = line[:index] + noise + line[index + rng.randrange(2) :]
    return line


def expected_station(item):
    def parse_field(key, value):
        if key in COORDINATES:
            is_decimal = type(value) is str and re.fullmatch(
                r" *[+-]?[0-9]+(\.[0-9]+)? *", value
            )
            return float(value) if is_decimal or type(value) in (int, float) else None
        limit = {"int": 2**31, "bigint": 2**63}.get(STATION_KEYS[key])
        if limit:
            return value if type(value) is int and -limit <= value < limit else None
        return value if value is None or type(value) is str else ANY

    return tuple(parse_field(key, item.get(key)) for key in STATION_KEYS)


def expected_snapshot(line):
    """Return a snapshot line's stations, or its rejection reason, using Python's JSON parser."""
    try:
        document = json.loads(line, parse_constant=_reject_json_constant)
    except ValueError:
        return "malformed_json"
    if not isinstance(document.get("stations"), list):
        return "no_stations"
    try:
        pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"
        datetime.fromisoformat(re.fullmatch(pattern, document["_id"])[0][:19])
    except (KeyError, TypeError, ValueError):
        return "bad_time"
    return [
        expected_station(item)
        for item in document["stations"]
        if isinstance(item, dict)
    ]


def expected_first_station(line):
    reason = expected_snapshot(line)
    if reason in ("malformed_json", "no_stations"):
        return reason
    first = next(iter(json.loads(line)["stations"]), None)
    fields = dict(
        zip(STATION_KEYS, expected_station(first if isinstance(first, dict) else {}))
    )
    return tuple(fields[key] for key in STATION_COLUMNS)


@pytest.fixture
def mangled_polls(spark):
    """Return a DataFrame of synthetic snapshot lines, many of them deliberately corrupted."""
    rng = random.Random(4)
    values = [None, 1, 2.5, 1e-5, 2**31, 2**63, True, [], {}, [{"a": "b"}]]
    values += ["1", "1.0E-5", "", '=":']

    def make_station_json():
        mutated_station = station(1) | {
            key: rng.choice(values) for key in STATION_KEYS if rng.random() < 0.04
        }
        extra_member = (
            f'"{rng.choice(list(STATION_KEYS))}": {json.dumps(rng.choice(values))}'
        )
        station_json = maybe_add_duplicate_key(
            rng, json.dumps(mutated_station), extra_member
        )
        return station_json if rng.random() < 0.9 else json.dumps(rng.choice(values))

    def make_snapshot_json():
        stations_json = ", ".join(make_station_json() for _ in range(rng.randrange(3)))
        extra_member = f'"{rng.choice(["_id", "stations", "x"])}": {json.dumps(rng.choice(values))}'
        return maybe_add_duplicate_key(
            rng,
            f'{{"_id": "2018-01-09T06:35:39.13", "stations": [{stations_json}]}}',
            extra_member,
        )

    return make_df(
        spark,
        "snapshot_lines",
        make_archive_rows(
            [corrupt_line(rng, make_snapshot_json()) for _ in range(5_000)]
        ),
    )


def test_first_stations_match_reference_parser_on_fuzzed_lines(mangled_polls):
    checked_df = check_snapshot_lines(mangled_polls).select(
        "raw_line", "reason", *STATION_COLUMNS
    )
    actual = {
        line: reason or tuple(fields) for line, reason, *fields in checked_df.collect()
    }
    assert [
        line for line in actual if actual[line] != expected_first_station(line)
    ] == []


def test_keep_first_array_item_truncates_only_target_array(spark):
    first = {"name": 'a"}],[{', "id": 1}
    line = json.dumps(
        {"_id": '"stations":[{}', "stations": [first, {"id": "x"}, 3], "more": [4]}
    )
    [truncated] = (
        spark.range(1).select(keep_first_array_item(F.lit(line), "stations")).first()
    )
    assert (
        json.loads(truncated).items()
        >= (json.loads(line) | {"stations": [first]}).items()
    )


def test_polls_match_reference_parser_on_fuzzed_lines(mangled_polls):
    checked_rows = check_poll_lines(mangled_polls).collect()
    mismatches = [
        r.raw_line
        for r in checked_rows
        if expected_snapshot(r.raw_line) != (r.reason or r.stations)
    ]
    assert mismatches == []
    assert len({row.reason for row in checked_rows}) == 4


def test_rejection_reasons_match_reference_parser_on_fuzzed_lines(spark):
    rng = random.Random(3)
    values = [
        None,
        1,
        -0.0,
        1e2,
        "1",
        "",
        True,
        [],
        {},
        [{"a": 1}],
        2**31,
        -(2**63),
        10**40,
    ]
    values.append(json.dumps({"$date": "2018-01-01T10:00:00"}))
    lines = []
    for _ in range(6_000):
        line = trip_line(
            **{key: rng.choice(values) for key in TRIP_KEYS if rng.random() < 0.05}
        )
        extra_member = (
            f'"{rng.choice(list(TRIP_KEYS))}": {json.dumps(rng.choice(values))}'
        )
        lines.append(
            corrupt_line(rng, maybe_add_duplicate_key(rng, line, extra_member))
        )

    checked_df = check_trip_lines(
        make_df(spark, "trip_lines", make_archive_rows(lines))
    )
    reasons = dict(tuples(checked_df, "raw_line", "reason"))
    assert reasons == {line: expected_rejection_reason(line) for line in lines}
    assert len(set(reasons.values())) == 5


def test_duplicate_key_uses_last_value_and_string_fields_accept_any_type(spark):
    line = (
        '{"user_type": "x", ' + trip_line(user_type=3, zip_code={"b": 1, "a": [2]})[1:]
    )
    checked_df = check_trip_lines(
        make_df(spark, "trip_lines", make_archive_rows([line]))
    )
    values = tuples(checked_df, "reason", "user_type", "zip_code", "hour")
    assert values == [(None, 3, '{"b":1,"a":[2]}', "12:00:00")]


def test_invalid_station_value_nulls_only_its_column(spark):
    station_lists = [
        [station(1, light="2", latitude=1e-5, longitude="1e-5")],
        [station(2, latitude=" 41.5 ", longitude="13,6"), 7],
        ["no object", station(3)],
    ]
    lines = make_archive_rows(
        json.dumps({"stations": stations}) for stations in station_lists
    )
    checked_df = check_snapshot_lines(make_df(spark, "snapshot_lines", lines))
    assert tuples(checked_df, "id", "light", "latitude", "longitude", "reason") == [
        (1, None, 1e-5, None, None),
        (2, 1, 41.5, None, None),
        (None, None, None, None, None),
    ]


def test_readings_deduplicate_snapshots_and_keep_last_entry_per_station(spark):
    snapshot = make_snapshot(
        1, [station(1, dock_bikes=1), None, station(None), station(1, dock_bikes=2)]
    )
    snapshots_df = make_df(
        spark,
        "station_snapshots",
        [snapshot, snapshot, make_snapshot(2, None), make_snapshot(3, [])],
    )
    assert tuples(readings(snapshots_df, "dock_bikes"), "station", "dock_bikes") == [
        (1, 2)
    ]


def test_recency_is_strictly_increasing_for_boundary_values(spark):
    timestamps = [
        "0001-01-01 00:00:00",
        "2018-01-01 00:00:00",
        "2018-01-01 00:00:00.000001",
    ]
    timestamps.append("9999-12-31 23:59:59.999999")
    snapshots = [
        make_snapshot(n, [station(1)], ts)
        for ts in timestamps
        for n in (-(2**63), 0, 1, 2**63 - 1)
    ]
    readings_df = readings(
        make_df(spark, "station_snapshots", snapshots), keep_repeated_polls=True
    )
    ordered_df = readings_df.orderBy("taken_at", "snapshot_id").select("recency")
    recencies = [row.recency for row in ordered_df.collect()]
    assert recencies == sorted(set(recencies)) and len(recencies) == len(snapshots)


def test_undated_latest_record_supersedes_earlier_version(spark):
    versions = [
        make_trip(_id="a"),
        make_trip("", _id="a", source_file="201802_Usage_Bikes.json"),
    ]
    assert dated_rides(rows.make_trips_df(spark, versions)).count() == 0

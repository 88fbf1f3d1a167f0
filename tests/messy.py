"""Generate a small synthetic dataset with far more data quality issues than the real feeds.

Values are drawn from short lists so that ties, boundary values and hot keys are common. Timestamps
cluster around midnight, month ends and both daylight saving time transitions.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.rows import make_snapshot, station, make_trip, trip_line

ANCHOR_TIMESTAMPS = [
    datetime(2018, 1, 31, 22),
    datetime(2018, 3, 4, 17),
    datetime(2018, 3, 11, 4),
    datetime(2018, 3, 25, 0),
    datetime(2018, 10, 28, 0),
    datetime(2018, 12, 31, 22),
]
EDGE_CASE_START_TIMES = [
    None,
    "",
    "2018-03-05",
    "2018-03-05T1",
    "2018-03-05T18:00",
    "2018-03-05 18:00:00Z",
    "2018-03-05🚲18:00:00",
    "2018-03-05T 5:00:00",
    "2018-03-05T+5:00:00",
    "2018-03-05T24:00:00.000+0100",
    "2018-03-05T99:00:00",
    "2018-03-05T23:59:60",
    "2018-03-99T10:00:00",
    "2018-02-30T18:00:00.000+0100",
    "2018-13-01T10:00:00",
    "2018-00-10T10:00:00",
    "2018/03/05T10:00:00",
    "05/03/2018 18:00:00",
    "２０１８-03-05T１０:00:00",
    "0000-01-01T10:00:00",
    "0001-01-09T00:00:00",
    "1582-10-10T10:00:00",
    "1969-12-31T23:55:00",
    "1970-01-01T01:00:00.000+0100",
    "2020-02-29T05:59:59",
    "9000-12-31T23:59:59",
]
MALFORMED_TIME_VALUES = ["2018-01-01T10:00:00", {}, [], {"$date": 5}]
STATION_IDS = [1] * 6 + [2, 2, 2, *range(3, 15), 0, -7, 2**63 - 1, -(2**63), None]
DURATIONS_SECONDS = [300] * 5 + [
    600,
    600,
    299,
    301,
    0,
    1,
    59,
    60,
    -5,
    7_200,
    7_201,
    86_400,
    86_401,
]
USER_DAY_CODES = ["filler"] * 5 + ["a0", "A0", "a0 ", "b1", "c9", "d8", " ", "", None]
ZIP_CODES = [
    "07001",
    " 07001 ",
    "07002",
    "7001",
    "070011",
    "07001\n",
    "\t07001",
    "０７００１",
    "",
    None,
]
EDGE_CASE_COORDINATES = [
    None,
    "",
    "41,35",
    "4135",
    "1e1",
    ".5",
    "5.",
    "NaN",
    " +41.3500 ",
    "41.35\n",
]
TRIP_FILES = [
    f"{period}_Usage_Bikes.json" for period in (201801, 201803, 201811, 201901)
]
STATION_FILES = [
    "Bikes_Stations_201803.json",
    "Bikes_Docks_1201807.json",
    "no period.json",
]


def generate_tables(seed):
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    trips = [_random_trip(rng, f"r{i:x}") for i in range(1_500)]
    redelivered = [
        {**_random_trip(rng, trip["_id"]), "source_file": "201902_Usage_Bikes.json"}
        for trip in rng.sample(trips, 150)
    ]
    resends = [
        {
            **_random_trip(rng, f"r{rng.randrange(1_400, 1_550):x}"),
            "resend_id": resend_id,
        }
        for resend_id in range(200)
    ]
    snapshots = [
        _random_snapshot(rng, snapshot_id)
        for snapshot_id in rng.sample(range(-50, 500), 150)
    ]
    return {
        "raw_trips": _shuffled(
            rng, trips + redelivered + trips[:100] + [trips[0]] * 300
        ),
        "trip_resends": _shuffled(rng, resends + resends[:30]),
        "station_snapshots": _shuffled(
            rng, snapshots + snapshots[:10] + [snapshots[0]] * 40
        ),
        "trip_lines": _generate_trip_lines(rng, trips[:500]),
        "snapshot_lines": _make_archive_rows(
            rng,
            [(s["source_file"], _generate_snapshot_line(rng, s)) for s in snapshots],
        ),
        "weather_days": _generate_weather(rng),
    }


def _shuffled(rng, rows):
    return rng.sample(rows, len(rows))


def _random_timestamp(rng):
    if rng.random() < 0.15:
        return datetime(2018, 1, 1) + timedelta(hours=rng.randrange(420 * 24))
    seconds = 300 * rng.randrange(48) + rng.choice([0, 0, 0, 0, 1, -1])
    return rng.choice(ANCHOR_TIMESTAMPS) + timedelta(seconds=seconds)


def _random_trip(rng, trip_id):
    valid_start_time = f"{_random_timestamp(rng).isoformat()}.000+0100"
    row = make_trip(
        rng.choice(EDGE_CASE_START_TIMES) if rng.random() < 0.12 else valid_start_time,
        rng.choice(STATION_IDS),
        rng.choice(STATION_IDS),
        rng.choice(
            [*DURATIONS_SECONDS, rng.randrange(2_000), 2**31 - 1, -(2**31), None]
        ),
        _id=trip_id,
        user_day_code=rng.choice(USER_DAY_CODES),
        user_type=rng.choice([0, 1, 1, 1, 2, 3, 7, -1, None]),
        agerange=rng.choice([0, 1, 3, 4, 4, 5, 6, 9, -1, None]),
        idplug_base=rng.choice([0, 1, 2, 255, None]),
        idunplug_base=rng.choice([0, 1, 2, None]),
        zip_code=rng.choice(ZIP_CODES),
        source_file=rng.choice([*TRIP_FILES, "plain name"]),
    )
    return row if rng.random() < 0.99 else {**row, "unplug_hourtime": None}


def _random_station(rng, station_id):
    location_index = (station_id or 0) % 11
    latitude = (
        rng.choice(EDGE_CASE_COORDINATES)
        if rng.random() < 0.3
        else f"{41.35 + location_index**1.5 / 2e3:.6f}"
    )
    return station(
        station_id,
        name=rng.choice(
            [f"Plaza {station_id}"] * 8 + [f"PLAZA {station_id}", 'Vía "2" ', None]
        ),
        address=rng.choice(["1 Test Street", "2 Test Street", None]),
        latitude=None if station_id == 13 else latitude,
        longitude=rng.choice(["-13.6"] * 6 + ["-13.601", "-181", None]),
        total_bases=rng.choice([24] * 8 + [27, 0, None]),
        dock_bikes=rng.choice([0, 0, 0, 1, 2, 3, 24, 30, -1, 2**31 - 1, None]),
        free_bases=rng.choice([0, 0, 5, None]),
        activate=rng.choice([1] * 8 + [0, None]),
        no_available=rng.choice([0] * 8 + [1, None]),
    )


def _random_snapshot(rng, snapshot_id):
    station_ids = rng.choices(
        [station_id for station_id in STATION_IDS if station_id != 3] + [99],
        k=rng.randrange(14),
    )
    records = [
        _random_station(rng, station_id) if rng.random() < 0.95 else None
        for station_id in station_ids
    ]
    taken_at = _random_timestamp(rng) + timedelta(
        microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    stations = records if rng.random() < 0.95 else None
    return make_snapshot(snapshot_id, stations, taken_at, rng.choice(STATION_FILES))


def _make_archive_rows(rng, file_lines):
    rows = [
        {"line_id": 7 * i - 100, "file_name": file_name, "raw_line": line}
        for i, (file_name, line) in enumerate(file_lines)
    ]
    return _shuffled(rng, rows)


def _corrupt_line(rng, line):
    """Return a synthetic, deliberately corrupted replacement for a JSON line."""
    truncated = line[: rng.randrange(1, len(line))]
    non_object_lines = ["", "  ", "null", "7", '"text"', f"[{line}]"]
    return rng.choice([*non_object_lines, line * 2, f"{line} x", truncated, "{}"])


def _generate_trip_lines(rng, trips):
    def make_fuzzed_line(trip):
        return rng.choice(
            [
                _corrupt_line(rng, trip_line(trip)),
                trip_line(trip, without=["ageRange"], agerange=1),
                trip_line(
                    trip, without=["zip_code"], remark={"zip_code": "1"}, user_type="x"
                ),
                trip_line(
                    trip, user_type=rng.choice(["1", "", 1.0, True, [1], {}, 2**31])
                ),
                trip_line(trip, idplug_station=rng.choice([2**31, 2**63])),
                trip_line(trip, unplug_hourTime=rng.choice(MALFORMED_TIME_VALUES)),
                trip_line(trip, zip_code=rng.choice([7001, False, ["a"]])),
                " " + trip_line(trip).replace("18:00", "\\u00318:00") + " ",
            ]
        )

    file_lines = [
        (t["source_file"], make_fuzzed_line(t) if rng.random() < 0.3 else trip_line(t))
        for t in trips
    ]
    clean_files = [
        "201806_Usage_Bikes.json",
        "a b+c%20:{x}[1]*.json",
        "part-7.json",
        ".hidden",
        "x/../y",
    ]
    return _make_archive_rows(
        rng,
        file_lines
        + file_lines[:20]
        + [(name, trip_line()) for name in clean_files * 2],
    )


def _generate_snapshot_line(rng, snapshot):
    def maybe_corrupt(record):
        if record is None or rng.random() < 0.8:
            return record
        dropped_key = rng.choice(["light", "dock_bikes"])
        return rng.choice(
            [
                {key: value for key, value in record.items() if key != dropped_key},
                {
                    **record,
                    "latitude": rng.choice([41.25, 41, 0.00001, True]),
                    "Extra": None,
                },
                {**record, "light": rng.choice(["1", 1.5, 2**31, [1]]), "number": 12},
                rng.choice([5, "text", [], {}]),
            ]
        )

    records = snapshot["stations"] and [
        maybe_corrupt(record) for record in snapshot["stations"]
    ]
    line = json.dumps({"_id": snapshot["taken_at"].isoformat(), "stations": records})
    missing_array_lines = [
        '{"error": "timeout"}',
        '{"stations": {}}',
        '{"stations": "[]"}',
    ]
    invalid_lines = [_corrupt_line(rng, line), *missing_array_lines]
    return line if rng.random() < 0.8 else rng.choice(invalid_lines)


def _generate_weather(rng):
    invalid_values = [None, math.nan, math.inf, -math.inf]
    return [
        {
            "obs_date": date(2018, 1, 1) + timedelta(days=day),
            "temp_c": (
                rng.choice(invalid_values)
                if rng.random() < 0.1
                else rng.uniform(-5, 35)
            ),
            "rain_mm": rng.choice(
                [0.0, 0.0, 0.0, 0.99, 1.0, 12.5, -1.0, rng.choice(invalid_values)]
            ),
        }
        for day in range(424)
        if rng.random() < 0.9
    ]

"""Explicit schemas for the feeds and tables. Schemas are never inferred from a feed."""

from collections.abc import Mapping


def ddl(fields: Mapping[str, str]) -> str:
    """Format field names and types as a DDL schema string, also valid inside ``struct<...>``."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in fields.items())


# JSON keys present in every line of a trip file.
TRIP_KEYS = {
    "user_day_code": "string",
    "idplug_base": "int",
    "user_type": "int",
    "idunplug_base": "int",
    "travel_time": "int",
    "idunplug_station": "bigint",
    "ageRange": "int",
    "idplug_station": "bigint",
    "unplug_hourTime": "struct<`$date`: string>",
    "zip_code": "string",
}

# JSON keys of each element in a snapshot's station array.
STATION_KEYS = {
    "activate": "int",
    "name": "string",
    "reservations_count": "int",
    "light": "int",
    "total_bases": "int",
    "free_bases": "int",
    "number": "string",
    "longitude": "string",
    "no_available": "int",
    "address": "string",
    "latitude": "string",
    "dock_bikes": "int",
    "id": "bigint",
}
REQUIRED_STATION_KEYS = tuple(key for key in STATION_KEYS if key != "dock_bikes")
COORDINATES = ("latitude", "longitude")
INTEGER_TYPES = ("int", "bigint")

# Columns of a flattened trip. ``hour`` is the full time of day, and ``age`` is an age band code.
TRIP_COLUMNS = {
    "user_day_code": "string",
    "idplug_base": "int",
    "user_type": "int",
    "idunplug_base": "int",
    "travel_time": "int",
    "start_station": "bigint",
    "end_station": "bigint",
    "age": "int",
    "year": "string",
    "month": "string",
    "day": "string",
    "hour": "string",
    "zip_code": "string",
}

# Columns of a flattened station record.
STATION_COLUMNS = {
    key: "double" if key in COORDINATES else sql_type
    for key, sql_type in STATION_KEYS.items()
    if key != "activate"
}

# Station array types in the raw feed and after loading.
RAW_STATION_LIST_TYPE = f"array<struct<{ddl(STATION_KEYS)}>>"
PARSED_STATION_LIST_TYPE = f"array<struct<{ddl(STATION_KEYS | STATION_COLUMNS)}>>"

_LINE_COLUMNS = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}
_RIDE_COLUMNS = {
    "_id": "string",
    **{key.lower(): sql_type for key, sql_type in TRIP_KEYS.items()},
}

# Schemas of the Parquet tables in a data folder.
TABLE_SCHEMAS = {
    "raw_trips": {**_RIDE_COLUMNS, "source_file": "string"},
    "trip_resends": {"resend_id": "bigint", **_RIDE_COLUMNS},
    "trip_lines": _LINE_COLUMNS,
    "station_snapshots": {
        "snapshot_id": "bigint",
        "taken_at": "timestamp_ntz",
        "stations": RAW_STATION_LIST_TYPE,
        "source_file": "string",
    },
    "snapshot_lines": _LINE_COLUMNS,
    "weather_days": {"obs_date": "date", "temp_c": "double", "rain_mm": "double"},
    "dock_releases": {
        "release_id": "bigint",
        "station": "bigint",
        "released_at": "timestamp_ntz",
    },
}

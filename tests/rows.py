"""Builders for small test datasets. All riders, stations and postal codes are synthetic."""

import itertools
import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pedalflow.sources.schemas import (
    STATION_KEYS,
    RAW_STATION_LIST_TYPE,
    TABLE_SCHEMAS,
    TRIP_KEYS,
    ddl,
)
from pedalflow.sources.trips import normalize_trips

_ride_id_counter = itertools.count()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    TRIP_KEYS["unplug_hourTime"]: pa.struct({"$date": pa.string()}),
}
_ARROW_TYPES[RAW_STATION_LIST_TYPE] = pa.list_(
    pa.struct({key: _ARROW_TYPES[dtype] for key, dtype in STATION_KEYS.items()})
)


def make_trip(
    start_time="2018-01-01T12:00:00.000+0100", start=1, end=2, seconds=300, **fields
):
    """Build a ``raw_trips`` row."""
    return {
        "_id": f"ride{next(_ride_id_counter):08d}",
        "user_day_code": "u1",
        "idplug_base": 2,
        "user_type": 1,
        "idunplug_base": 1,
        "travel_time": seconds,
        "idunplug_station": start,
        "agerange": 0,
        "idplug_station": end,
        "unplug_hourtime": {"$date": start_time},
        "zip_code": "08001",
        "source_file": "201801_Usage_Bikes.json",
        **fields,
    }


def trip_line(row=None, without=(), **changes):
    """Serialize a ``raw_trips`` row as a JSON line in the trip file format."""
    row = row or make_trip()
    document = {
        "_id": row["_id"],
        **{key: row[key.lower()] for key in TRIP_KEYS},
        **changes,
    }
    return json.dumps(
        {key: value for key, value in document.items() if key not in without}
    )


def station(station_id, **fields):
    """Build a record for a snapshot's ``stations`` array."""
    return {
        "activate": 1,
        "name": f"Station {station_id}",
        "reservations_count": 0,
        "light": 1,
        "total_bases": 24,
        "free_bases": 14,
        "number": f"{station_id}a",
        "longitude": "-13.6",
        "no_available": 0,
        "address": "1 Test Street",
        "latitude": "41.35",
        "dock_bikes": 10,
        "id": station_id,
        **fields,
    }


def make_snapshot(
    snapshot_id,
    stations,
    timestamp="2018-01-01 12:00:00",
    file="Bikes_Stations_201801.json",
):
    """Build a ``station_snapshots`` row."""
    taken_at = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return {
        "snapshot_id": snapshot_id,
        "taken_at": taken_at,
        "stations": stations,
        "source_file": file,
    }


def make_archive_rows(lines, file="201801_Usage_Bikes.json"):
    """Build ``trip_lines`` or ``snapshot_lines`` rows from raw lines."""
    return [
        {"line_id": i, "file_name": file, "raw_line": line}
        for i, line in enumerate(lines)
    ]


def _to_arrow_table(table_name, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table_name, rows):
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), ddl(TABLE_SCHEMAS[table_name])
    )


def make_trips_df(spark, rows):
    """Create a normalized trips DataFrame from ``raw_trips`` rows."""
    return normalize_trips(make_df(spark, "raw_trips", rows))


def write_table(path, table_name, rows):
    """Write rows to a single Parquet file using the named table's schema."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def write_tables(data_dir, **rows):
    """Write all tables to a data directory and return its path. Omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            Path(data_dir, f"{table_name}.parquet"),
            table_name,
            rows.get(table_name, ()),
        )
    return str(data_dir)


def write_lines(path, lines):
    """Write a JSON-lines file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def tuples(result, *columns):
    """Collect a DataFrame, or the selected columns, as tuples sorted with nulls last."""
    rows = (result.select(*columns) if columns else result).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )

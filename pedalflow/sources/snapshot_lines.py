"""Validate and flatten the raw lines of station files.

A line is rejected as ``malformed_json`` if it is not exactly one JSON object, and as
``no_stations`` if that object has no station array. Within a station, a type mismatch nulls only
the affected field.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions import json_text
from pedalflow.functions.columns import ColumnOrName
from pedalflow.functions.text import plain_decimal, station_file_period
from pedalflow.functions.times import parse_poll_time
from pedalflow.operators.projection import with_computed
from pedalflow.sources.schemas import (
    COORDINATES,
    INTEGER_TYPES,
    STATION_COLUMNS,
    STATION_KEYS,
    RAW_STATION_LIST_TYPE,
)

_PARSE_ERROR_REASON = """CASE WHEN typed IS NULL AND loose IS NULL THEN 'malformed_json'
                      WHEN typed.stations IS NULL AND elements IS NULL THEN 'no_stations' END"""

# Spark formats very small or large numbers with an exponent, which is invalid in a quoted value.
_HAS_EXPONENT = (
    "exists(typed.stations, s -> s.latitude LIKE '%E%' OR s.longitude LIKE '%E%')"
)


def check_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Add the first station, ``period`` and ``reason`` to each line (``file_name, raw_line``)."""
    truncated_line = json_text.keep_first_array_item("raw_line", "stations")
    parsed = _parse(lines, RAW_STATION_LIST_TYPE, _HAS_EXPONENT, truncated_line)
    first_station = _normalize_stations(
        F.slice("typed.stations", 1, 1), F.slice("elements", 1, 1)
    )
    return with_computed(parsed, "first", F.get(first_station, 0)).select(
        *(f"first.{key}" for key in STATION_COLUMNS),
        station_file_period("file_name").alias("period"),
        *lines.columns,
        "reason",
    )


def check_poll_lines(lines: DataFrame) -> DataFrame:
    """Add ``snapshot_id, taken_at, stations, period`` and ``reason`` to each line.

    ``stations`` contains every object in the array, with numeric coordinates. A line whose ``_id``
    is not a valid timestamp gets the reason ``bad_time``. ``snapshot_id`` is a hash of the line, so
    duplicate lines share it.
    """
    stations = _normalize_stations(
        F.array_compact("typed.stations"),
        F.filter("elements", lambda item: item.startswith("{")),
    )
    taken_at = parse_poll_time(
        F.coalesce("typed._id", json_text.json_string(F.col("loose._id")))
    )
    return _parse(lines, RAW_STATION_LIST_TYPE, _HAS_EXPONENT).select(
        F.xxhash64("raw_line").alias("snapshot_id"),
        taken_at.alias("taken_at"),
        stations.alias("stations"),
        station_file_period("file_name").alias("period"),
        *lines.columns,
        F.coalesce("reason", F.when(taken_at.isNull(), "bad_time")).alias("reason"),
    )


def with_station_keys(lines: DataFrame) -> DataFrame:
    """Add ``reason`` and ``station_keys``.

    ``station_keys`` has one entry per array element: its keys, or null if it is not an object.
    """
    station_keys = """coalesce(transform(typed.stations, station -> map_keys(station)),
                               transform(elements, station -> json_object_keys(station)))"""
    parsed = _parse(lines, "array<map<string, string>>")
    return parsed.selectExpr(
        *lines.columns, "reason", f"{station_keys} AS station_keys"
    )


def _parse(
    lines: DataFrame,
    array_type: str,
    reparse_when: str = "false",
    line: ColumnOrName = "raw_line",
) -> DataFrame:
    """Parse each line into ``typed``, and set ``reason`` if it has no station array.

    Stations are parsed as ``array_type``. A line that does not match the schema, or that satisfies
    ``reparse_when``, is parsed again without types into ``loose`` and ``elements``.
    """
    typed = json_text.parse_object(line, f"_id: string, stations: {array_type}")
    untyped = json_text.parse_untyped_object(line, ["_id", "stations"])
    parsed = with_computed(lines, "typed", typed)
    parsed = with_computed(
        parsed, "loose", F.when(F.expr(f"typed IS NULL OR {reparse_when}"), untyped)
    )
    parsed = with_computed(
        parsed, "elements", json_text.json_items(F.col("loose.stations"))
    )
    return parsed.withColumn("reason", F.expr(_PARSE_ERROR_REASON))


def _normalize_stations(typed: Column, elements: Column) -> Column:
    """Return stations with numeric coordinates, preferring the untyped elements when present."""
    members = F.transform(
        elements, lambda item: json_text.json_members(item, STATION_KEYS)
    )
    return F.coalesce(
        F.transform(members, _normalize_untyped_station),
        F.transform(typed, _normalize_typed_station),
    )


def _normalize_typed_station(station: Column) -> Column:
    fields = {key: station[key] for key in STATION_KEYS}
    return _struct(fields | {key: plain_decimal(fields[key]) for key in COORDINATES})


def _normalize_untyped_station(station: Column) -> Column:
    def parse_field(key: str, value: Column) -> Column:
        if key in COORDINATES:
            quoted_number = plain_decimal(json_text.json_string(value))
            return F.coalesce(json_text.json_number(value), quoted_number)
        if STATION_KEYS[key] in INTEGER_TYPES:
            return json_text.json_integer(value, STATION_KEYS[key])
        return json_text.json_text(value)

    return _struct({key: parse_field(key, station[key]) for key in STATION_KEYS})


def _struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(key) for key, value in fields.items()))

"""Validate and flatten the raw lines of trip files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions import json_text
from pedalflow.functions.text import trip_file_period
from pedalflow.functions.times import parse_start
from pedalflow.operators.projection import with_computed
from pedalflow.sources.schemas import INTEGER_TYPES, TRIP_KEYS, ddl
from pedalflow.sources.trips import normalize_trips

_KEYS = {"_id": "string", **TRIP_KEYS}
_INTEGER_KEYS = [
    key for key, data_type in TRIP_KEYS.items() if data_type in INTEGER_TYPES
]
_TEXT_KEYS = [key for key, data_type in TRIP_KEYS.items() if data_type == "string"]

# Match non-string JSON values that Spark has coerced to strings. The first pattern matches numbers
# that it may have reformatted; the second matches a coerced value of any type.
_SERIALIZED_FLOAT_PATTERN = r'^(-?\d+\.\d+(E-?\d+)?|0|"-?Infinity")\z'
_SERIALIZED_JSON_PATTERN = r'^([\[{"]|(true|false|[-\d.E]+)\z)'


def check_trip_lines(lines: DataFrame) -> DataFrame:
    """Add the trip columns, ``period`` and ``reason`` to each line (``file_name``, ``raw_line``).

    ``reason`` is null for a valid line, and otherwise names the first failed check:

    * ``malformed_json``: the line is not exactly one JSON object;
    * ``missing_key``: a trip key is missing (a key with a null value counts as present);
    * ``bad_type``: an integer key holds neither null nor an integer that fits its column;
    * ``bad_time``: the start time is not a valid timestamp.

    ``ride_id`` is null unless ``_id`` is a string, and ``source_file`` is the file name. A typical
    line is parsed once. Only lines with a null value or a type mismatch are parsed again.
    """
    parsed = with_computed(
        lines, "typed", json_text.parse_object("raw_line", ddl(_KEYS))
    )
    untyped = F.when(
        F.isnull("typed"), json_text.parse_untyped_object("raw_line", _KEYS)
    )
    fallback_trip = F.struct(*(_parse_untyped_field(key).alias(key) for key in _KEYS))
    parsed = with_computed(parsed, "loose", untyped)
    parsed = with_computed(parsed, "trip", F.coalesce("typed", fallback_trip))

    has_null = F.expr(" OR ".join(f"typed.{key} IS NULL" for key in TRIP_KEYS))
    present_keys = F.json_object_keys(json_text.strip_bom("raw_line"))
    missing_keys = F.array_except(F.lit(list(TRIP_KEYS)), present_keys)
    has_bad_type = " OR ".join(
        f"isnotnull(loose.{key}) AND isnull(trip.{key})" for key in _INTEGER_KEYS
    )
    reason = (
        F.when(F.expr("typed IS NULL AND loose IS NULL"), "malformed_json")
        .when(has_null & (F.size(missing_keys) > 0), "missing_key")
        .when(F.expr(has_bad_type), "bad_type")
        .when(parse_start("trip.unplug_hourTime.`$date`").isNull(), "bad_time")
    )
    validated = with_computed(parsed, "reason", reason).select(
        *lines.columns, "reason", "trip.*"
    )
    text_fields = {key: _original_field_text(key) for key in _TEXT_KEYS} | {
        "_id": _string_id_or_null()
    }
    provenance = {
        "source_file": F.col("file_name"),
        "period": trip_file_period("file_name"),
    }
    return normalize_trips(
        validated.withColumns(text_fields | provenance), keep=[*lines.columns, "reason"]
    )


def _parse_untyped_field(key: str) -> Column:
    value = F.col("loose")[key]
    if key in _INTEGER_KEYS:
        return json_text.json_integer(value, _KEYS[key])
    if _KEYS[key] == "string":
        return json_text.json_text(value)
    start = json_text.json_members(value, ["$date"])["$date"]
    return F.struct(json_text.json_string(start).alias("$date"))


def _original_field_text(key: str) -> Column:
    value = F.col(key)
    raw_literal = json_text.extract_number_literal("raw_line", key)
    return F.when(value.rlike(_SERIALIZED_FLOAT_PATTERN), raw_literal).otherwise(value)


def _string_id_or_null() -> Column:
    value = F.col("_id")
    string_id = json_text.json_string(
        json_text.parse_untyped_object("raw_line", ["_id"])["_id"]
    )
    return F.when(value.rlike(_SERIALIZED_JSON_PATTERN), string_id).otherwise(value)

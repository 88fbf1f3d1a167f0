"""Read and flatten the station feed.

A *snapshot* is one poll, containing an array of stations. A *record* is a raw element of that
array. A *reading* is the state of one station in one poll, after deduplication.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.text import plain_decimal, station_file_period
from pedalflow.operators.projection import with_computed
from pedalflow.sources import files
from pedalflow.sources.schemas import (
    COORDINATES,
    STATION_COLUMNS,
    STATION_KEYS,
    RAW_STATION_LIST_TYPE,
    ddl,
)

TIME_ORDER = ["taken_at", "snapshot_id"]

# TIME_ORDER encoded as one number: microseconds, scaled beyond the range of a 64-bit id. Spark can
# compute the maximum of a number with a hash aggregation, whereas a struct requires a sort.
_RECENCY = """CAST(CAST(taken_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)) * 1000000
                   AS decimal(18, 0)) * 20000000000000000000BD + snapshot_id AS recency"""


def read_snapshots(
    spark: SparkSession, paths: Sequence[str], with_period: bool = False
) -> DataFrame:
    """Read snapshots from JSON Lines files, failing on the first malformed line.

    The files contain the poll time but no poll id, so ``snapshot_id`` is a content hash that
    duplicate lines share. Returns an empty DataFrame if ``paths`` is empty.
    """
    raw = files.read_json(
        spark, paths, ddl({"_id": "string", "stations": RAW_STATION_LIST_TYPE})
    )
    snapshots = raw.select(
        F.xxhash64("_id", "stations").alias("snapshot_id"),
        F.col("_id").try_cast("timestamp_ntz").alias("taken_at"),
        "stations",
        "source_file",
    )
    return with_file_period(snapshots) if with_period else snapshots


def from_polls(polls: DataFrame) -> DataFrame:
    """Convert polls stored by a load to the snapshot schema used by the station reports."""
    field_arrays = {key: F.col(f"stations.{key}") for key in STATION_KEYS}
    for key in COORDINATES:
        format_expr = "nvl2(degrees, format_string('%.17f', degrees), NULL)"
        field_arrays[key] = F.expr(
            f"transform(stations.{key}, degrees -> {format_expr})"
        )
    stations = F.arrays_zip(
        *(values.alias(key) for key, values in field_arrays.items())
    )
    return polls.select(
        *TIME_ORDER, stations.alias("stations"), F.expr("file_name AS source_file")
    )


def with_file_period(snapshots: DataFrame) -> DataFrame:
    """Add ``period``, parsed from the snapshot's source file name."""
    return snapshots.withColumn("period", station_file_period("source_file"))


def first_station(snapshots: DataFrame) -> DataFrame:
    """Return the first record of each snapshot, with null station fields if there is none."""
    return _flatten(snapshots.withColumn("record", F.get("stations", 0)))


def all_stations(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot into one row per record."""
    return _flatten(snapshots.withColumn("record", F.explode("stations")))


def _flatten(records: DataFrame) -> DataFrame:
    provenance = [name for name in ("snapshot_id", "period") if name in records.columns]
    flattened = records.selectExpr(
        *provenance, *(f"record.{name}" for name in STATION_COLUMNS)
    )
    return flattened.withColumns({name: plain_decimal(name) for name in COORDINATES})


def with_station_fields(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Prune ``stations`` to ``id`` and ``fields``, so the Parquet scan skips the other fields."""
    field_arrays = [F.col(f"stations.{name}").alias(name) for name in ("id", *fields)]
    return snapshots.withColumn("stations", F.arrays_zip(*field_arrays))


def listings(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Like :func:`readings`, but keep duplicates and add each record's array index as ``place``."""
    return _unnest(_select_field_arrays(snapshots, fields), fields)


def readings(
    snapshots: DataFrame, *fields: str, keep_repeated_polls: bool = False
) -> DataFrame:
    """Return ``taken_at, snapshot_id, recency, station`` and ``fields`` per poll and station.

    ``recency`` is a numeric sort key that increases with time. If a poll lists a station more than
    once, the last entry is kept. Polls are deduplicated before they are exploded, so individual
    readings are never shuffled. Callers that tolerate duplicate polls can set
    ``keep_repeated_polls`` to skip that shuffle too.
    """
    polls = _select_field_arrays(snapshots, fields)
    if not keep_repeated_polls:
        polls = polls.dropDuplicates(["snapshot_id"])
    reversed_ids = F.expr(
        "IF(size(array_distinct(station)) < size(station), reverse(station), NULL)"
    )
    entries = _unnest(with_computed(polls, "backwards", reversed_ids), fields)
    is_last = "backwards IS NULL OR array_position(backwards, station) = size(backwards) - place"
    return entries.filter(is_last).drop("backwards", "place")


def _select_field_arrays(snapshots: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select one array per requested field, which enables nested column pruning in Parquet."""
    field_arrays = (f"stations.{name} AS {name}" for name in fields)
    return snapshots.selectExpr(*TIME_ORDER, "stations.id AS station", *field_arrays)


def _unnest(polls: DataFrame, fields: Sequence[str]) -> DataFrame:
    poll_columns = [name for name in polls.columns if name not in ("station", *fields)]
    exploded = polls.selectExpr("*", _RECENCY).selectExpr(
        "*", "posexplode(station) AS (place, id)"
    )
    values = (f"{name}[place] AS {name}" for name in fields)
    flattened = exploded.selectExpr(
        *poll_columns, "recency", "place", "id AS station", *values
    )
    return flattened.filter("station IS NOT NULL")

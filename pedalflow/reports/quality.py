"""Data profiling and data quality reports for the trip and station feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.json_text import parse_object, strip_bom
from pedalflow.functions.labels import AGE_BANDS, USER_TYPES
from pedalflow.functions.text import trip_file_period
from pedalflow.functions.times import year_month
from pedalflow.operators.frequency import column_frequencies, sums, value_counts
from pedalflow.operators.projection import with_computed
from pedalflow.operators.ranking import preview, with_rank
from pedalflow.reports.demand import trips_at_time
from pedalflow.sources.files import monthly_file_names
from pedalflow.sources.schemas import (
    REQUIRED_STATION_KEYS,
    STATION_COLUMNS,
    TRIP_COLUMNS,
)
from pedalflow.sources.snapshot_lines import with_station_keys
from pedalflow.sources.snapshots import first_station, with_file_period
from pedalflow.sources.trip_lines import check_trip_lines
from pedalflow.sources.trips import HAS_RIDER, HAS_ROUTE, with_start
from pedalflow.storage.workspace import materialize

# Maps each failure count column to the SQL predicate that a valid trip satisfies.
_QUALITY_TESTS = {
    "bad_time": "started_at IS NOT NULL",
    "bad_user_type": f"user_type BETWEEN 0 AND {len(USER_TYPES) - 1}",
    "bad_age": f"age BETWEEN 0 AND {len(AGE_BANDS) - 1}",
    "bad_duration": "travel_time >= 1",
    "no_station": HAS_ROUTE,
    "no_rider": HAS_RIDER,
}


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Return ``key, records, share`` for the top-level keys of JSON objects in ``raw_line``."""
    return _count_keys(_object_keys(lines, "any")).drop("feed")


def profile_feeds(trip_lines: DataFrame, snapshot_lines: DataFrame) -> DataFrame:
    """Return ``feed, key, records, share`` for ``trips``, ``snapshots`` and nested ``stations``."""
    root_keys = F.when(F.expr("NOT reason <=> 'malformed_json'"), _raw_line_keys())
    all_keys = F.concat(F.array(root_keys), F.coalesce("station_keys", F.array()))
    exploded = with_station_keys(snapshot_lines).select(
        F.posexplode(all_keys).alias("place", "keys")
    )
    station_feed = exploded.selectExpr(
        "IF(place = 0, 'snapshots', 'stations') AS feed", "keys"
    )
    return _count_keys(station_feed.union(_object_keys(trip_lines, "trips")))


def _raw_line_keys() -> Column:
    return F.json_object_keys(strip_bom("raw_line"))


def _object_keys(lines: DataFrame, feed: str) -> DataFrame:
    is_object = parse_object("raw_line", "_id string").isNotNull()
    with_keys = with_computed(lines, "keys", F.when(is_object, _raw_line_keys()))
    return with_keys.select(F.lit(feed).alias("feed"), "keys")


def _count_keys(records: DataFrame) -> DataFrame:
    """Count records per feed and key, pre-aggregating by the few distinct key lists."""
    key_lists = materialize(
        value_counts(records.dropna(), "feed", "keys", name="records")
    )
    totals = key_lists.groupBy("feed").agg(F.sum("records").alias("total"))
    return (
        key_lists.selectExpr("feed", "explode(array_distinct(keys)) AS key", "records")
        .groupBy("feed", "key")
        .agg(*sums("records"))
        .join(F.broadcast(totals), "feed")
        .selectExpr("feed", "key", "records", "records / total AS share")
    )


def invalid_trip_records(lines: DataFrame) -> DataFrame:
    """Return the trip lines that a load would reject, each with its ``reason``."""
    return (
        check_trip_lines(lines)
        .filter("reason IS NOT NULL")
        .select(*lines.columns, "reason")
    )


def invalid_snapshot_records(lines: DataFrame) -> DataFrame:
    """Return unparseable, empty or ``incomplete`` snapshot lines, each with its ``reason``."""
    is_complete = f"size(array_except(array{REQUIRED_STATION_KEYS}, keys)) <=> 0"
    incomplete_count = F.expr(
        f"array_size(filter(station_keys, keys -> NOT {is_complete}))"
    )
    validated = with_computed(
        with_station_keys(lines), "incomplete", incomplete_count
    ).selectExpr(
        *lines.columns,
        """CASE WHEN reason IS NOT NULL THEN reason
                WHEN size(station_keys) = 0 THEN 'empty_stations'
                WHEN incomplete > 0 THEN 'missing_key' END AS reason""",
        "bigint(nullif(incomplete, 0)) AS incomplete",
    )
    return validated.filter("reason IS NOT NULL")


def first_trip_at_time(
    lines: DataFrame, year: int, time: str = "18:00:00"
) -> DataFrame:
    """Return the first valid trip in a year's files that starts at exactly ``time``, flattened."""
    # Filter before parsing: a matching line must contain the literal time or an escape sequence.
    raw_line = F.col("raw_line")
    candidates = lines.filter(F.col("file_name").isin(monthly_file_names(year))).filter(
        raw_line.contains(time) | raw_line.contains("\\")
    )
    matches = trips_at_time(check_trip_lines(candidates).filter("reason IS NULL"), time)
    return preview(matches, 1, ["file_name", "line_id"]).selectExpr(*TRIP_COLUMNS)


def station_preview(snapshots: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first station of each of the first ``num_rows`` snapshots, with a ``row_no``."""
    first_records = preview(first_station(snapshots), num_rows, ["snapshot_id"])
    return with_rank(first_records, [], ["snapshot_id"]).selectExpr(
        "rank AS row_no", *STATION_COLUMNS
    )


def rides_by_period(trips: DataFrame) -> DataFrame:
    """Count total, late-arriving (from an earlier month) and undated rides per file period."""
    daily_counts = value_counts(
        with_start(trips), "source_file", "ride_date"
    ).withColumns(
        {
            "period": trip_file_period("source_file"),
            "ride_month": year_month("ride_date"),
        }
    )
    return daily_counts.groupBy("period").agg(
        *sums("rides"),
        F.expr("sum(IF(ride_month < period, rides, 0)) AS late_rides"),
        F.expr("sum(IF(ride_month IS NULL, rides, 0)) AS undated_rides"),
    )


def snapshots_by_period(snapshots: DataFrame) -> DataFrame:
    """Count snapshots, station records and distinct stations per file period."""
    station_ids = with_file_period(
        snapshots.selectExpr("source_file", "stations.id AS ids")
    )
    records = station_ids.selectExpr(
        "period", "posexplode_outer(ids) AS (place, station)"
    )
    per_station = records.groupBy("period", "station").agg(
        F.expr("count_if(coalesce(place, 0) = 0) AS snapshots"),
        F.count("place").alias("station_records"),
    )
    return per_station.groupBy("period").agg(
        *sums("snapshots", "station_records"), F.count("station").alias("stations")
    )


def trip_quality_by_period(trips: DataFrame) -> DataFrame:
    """Count rows, duplicate ride ids and failures of each quality check per file period."""
    failure_counts = [
        F.expr(f"count_if(({rule}) IS NOT TRUE) AS {name}")
        for name, rule in _QUALITY_TESTS.items()
    ]
    return (
        with_start(trips)
        .groupBy(trip_file_period("source_file").alias("period"))
        .agg(
            F.expr("count(*) AS rides"),
            F.expr("count(*) - count(DISTINCT ride_id) AS repeats"),
            *failure_counts,
        )
    )


def trip_value_counts(trips: DataFrame) -> DataFrame:
    """Return an exact frequency table (``field, value, rides``) of every flattened trip column."""
    return column_frequencies(trips, TRIP_COLUMNS)

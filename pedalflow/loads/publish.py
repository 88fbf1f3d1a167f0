"""The published trip table: typed, labelled and partitioned by ride month.

Rows are rebalanced by month on write. Otherwise every task would write small files to earlier
partitions for its few late-arriving rides.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.labels import age_label, season, user_type_label
from pedalflow.functions.times import daypart, year_month
from pedalflow.loads.screened import LoadResult
from pedalflow.sources.schemas import ddl
from pedalflow.sources.trips import with_start
from pedalflow.storage.versions import VersionedFolder

PUBLISHED_COLUMNS = {
    "ride_id": "string",
    "ride_month": "string",
    "started_at": "timestamp_ntz",
    "season": "string",
    "daypart": "string",
    "user_label": "string",
    "age_label": "string",
    "start_station": "bigint",
    "end_station": "bigint",
    "travel_time": "int",
    "user_day_code": "string",
    "zip_code": "string",
    "source_file": "string",
}
_STORED_SCHEMA = ddl({**PUBLISHED_COLUMNS, "start_text": "string", "outcome": "string"})


def label_trips(trips: DataFrame) -> DataFrame:
    """Add the published columns. Time-derived columns are null if the start time is invalid."""
    return with_start(trips).withColumns(
        {
            "ride_month": year_month("ride_date"),
            "season": season(F.month("ride_date")),
            "daypart": daypart(F.hour("started_at")),
            "user_label": user_type_label("user_type"),
            "age_label": age_label("age"),
        }
    )


def publish_trips(trips: DataFrame, path: str) -> LoadResult:
    """Overwrite and return the table at ``path``, quarantining trips without a valid start time."""
    routed = label_trips(trips).selectExpr(
        *PUBLISHED_COLUMNS,
        "IF(started_at IS NULL, start_text, NULL) AS start_text",
        "IF(started_at IS NULL, 'quarantined', 'loaded') AS outcome",
    )
    rebalanced = routed.hint("rebalance", "ride_month")
    VersionedFolder(trips.sparkSession, path).replace(
        rebalanced, ["outcome", "ride_month"]
    )
    return read_published(trips.sparkSession, path)


def read_published(spark: SparkSession, path: str) -> LoadResult:
    """Read the published table and its quarantine. Filters on ``ride_month`` prune partitions."""
    stored = VersionedFolder(spark, path, _STORED_SCHEMA).latest()
    return LoadResult(
        stored.filter("outcome = 'loaded'").selectExpr(*PUBLISHED_COLUMNS),
        stored.filter("outcome = 'quarantined'").selectExpr(
            *PUBLISHED_COLUMNS, "start_text"
        ),
    )

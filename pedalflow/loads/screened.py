"""Tables that store accepted and quarantined lines together.

Both are stored in a single write, so each line is parsed once and neither is visible without the
other. Raw text is retained only for quarantined lines. Filters on ``period`` prune partitions.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.sources.schemas import (
    PARSED_STATION_LIST_TYPE,
    STATION_COLUMNS,
    TRIP_COLUMNS,
    ddl,
)
from pedalflow.storage import filesystem
from pedalflow.storage.versions import VersionedFolder, replace_partitions

LOADED_TRIP_COLUMNS = {
    **TRIP_COLUMNS,
    **dict.fromkeys(["start_text", "ride_id", "source_file", "period"], "string"),
}
LOADED_STATION_COLUMNS = {**STATION_COLUMNS, "period": "string"}
LOADED_POLL_COLUMNS = {
    "snapshot_id": "bigint",
    "taken_at": "timestamp_ntz",
    "stations": PARSED_STATION_LIST_TYPE,
    "file_name": "string",
    "period": "string",
}

_QUARANTINE_COLUMNS = {"file_name": "string", "reason": "string", "raw_line": "string"}


class LoadResult(NamedTuple):
    """The accepted and quarantined rows of a load. Together they account for every input row."""

    loaded: DataFrame
    quarantined: DataFrame


class VersionedLoadTable:
    """A versioned table of validated lines, partitioned by ``outcome`` (loaded or quarantined)."""

    _PARTITIONS = ["outcome", "period"]

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self.columns = columns
        self.folder = VersionedFolder(spark, path, _stored_schema(columns))

    def replace(self, validated: DataFrame) -> LoadResult:
        """Overwrite the table with validated lines, and read them back."""
        self.folder.replace(_with_outcome(validated, self.columns), self._PARTITIONS)
        return self.latest()

    def append(self, validated: DataFrame, version: int) -> None:
        """Append validated lines as ``version``, unless that version already exists."""
        self.folder.write(
            _with_outcome(validated, self.columns), version, self._PARTITIONS
        )

    def latest(self) -> LoadResult:
        """Read the latest version, for loads that overwrite the table."""
        return _split_by_outcome(self.folder.latest(), self.columns)

    def everything(self) -> LoadResult:
        """Read the union of all versions, for loads that append to the table."""
        return _split_by_outcome(self.folder.read(), self.columns)


class PeriodTable:
    """A table of validated lines partitioned by period. A load overwrites only its own periods."""

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self.spark = spark
        self.path = path
        self.columns = columns

    def replace_periods(self, validated: DataFrame) -> LoadResult:
        """Overwrite the period partitions present in ``validated``, and return the full table."""
        replace_partitions(
            _with_outcome(validated, self.columns), self.path, ["period", "outcome"]
        )
        return self.read()

    def read(self) -> LoadResult:
        """Read all periods."""
        paths = [self.path] if filesystem.exists(self.spark, self.path) else []
        stored = self.spark.read.schema(_stored_schema(self.columns)).parquet(*paths)
        return _split_by_outcome(stored, self.columns)


def _stored_schema(columns: Mapping[str, str]) -> str:
    return ddl({**columns, **_QUARANTINE_COLUMNS, "outcome": "string"})


def _with_outcome(validated: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return validated.select(*{**columns, **_QUARANTINE_COLUMNS}).withColumns(
        {
            "raw_line": F.expr("IF(reason IS NULL, NULL, raw_line)"),
            "outcome": F.expr("IF(reason IS NULL, 'loaded', 'quarantined')"),
        }
    )


def _split_by_outcome(stored: DataFrame, columns: Mapping[str, str]) -> LoadResult:
    return LoadResult(
        stored.filter("outcome = 'loaded'").selectExpr(*columns),
        stored.filter("outcome = 'quarantined'").selectExpr(*_QUARANTINE_COLUMNS),
    )

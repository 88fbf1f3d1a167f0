"""Unbounded state, partitioned by week so a batch reads and rewrites only the weeks it affects.

Each version adds one *piece*, a directory of Parquet files, to every week that it changes. It also
stores a manifest of the table's current pieces, so readers do not have to list other directories.
When a week accumulates too many pieces, they are compacted into one.
"""

import json
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.operators.frequency import sums
from pedalflow.operators.ranking import latest_per_key
from pedalflow.storage import filesystem
from pedalflow.storage.versions import VersionedFolder

MAX_PIECES = 8

MergeFunction = Callable[[DataFrame], DataFrame]

_UNDATED_PARTITION = "week=undated"
# Filter on the epoch day, since Spark shifts some old dates during Parquet predicate pushdown.
_DAY = "unix_date(date) AS day"
_WEEK = "coalesce(string(floor(unix_date(date) / 7)), 'undated') AS week"


def keep_all(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. This is the merge function for append-only tables."""
    return rows


def upsert_by_key(key: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the latest version of each key."""
    return lambda rows: latest_per_key(rows, key, ["version"])


def sum_by_key(key: Sequence[str], *amounts: str) -> MergeFunction:
    """Return a merge function that sums ``amounts`` by key and date."""

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key, "date").agg(
            *sums(*amounts), F.max("version").alias("version")
        )

    return merge


class DatePartitionedTable:
    """A table partitioned by week of ``date``. Rows are read with the ``version`` that wrote them.

    A row's date may become null but must not otherwise change. Every read includes null-date rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: MergeFunction = keep_all,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = f"{schema}, version int, day int"
        self.fold = fold

    def commit(self, changes: DataFrame, version: int) -> None:
        """Commit changes as ``version``, unless that version already exists."""
        manifest = self._pieces(before=version)
        weeks_to_compact = [
            week for week, pieces in manifest.items() if len(pieces) >= MAX_PIECES
        ]
        outputs = {"changes": changes.withColumn("version", F.lit(version))}
        if weeks_to_compact:
            old_pieces = [
                piece for week in weeks_to_compact for piece in manifest.pop(week)
            ]
            outputs["folded"] = self.fold(self._scan(old_pieces))

        with self.folder.writing(version) as staging_dir:
            for subdir, df in outputs.items():
                rebalanced_df = df.selectExpr("*", _DAY, _WEEK).hint(
                    "rebalance", "week"
                )
                sorted_df = rebalanced_df.sortWithinPartitions("week", "day")
                sorted_df.write.partitionBy("week").parquet(f"{staging_dir}/{subdir}")
                for week in filesystem.list_names(
                    self.spark, f"{staging_dir}/{subdir}"
                ):
                    if week.startswith("week="):
                        manifest.setdefault(week, []).append(
                            (version, f"{subdir}/{week}")
                        )
            filesystem.write_text(
                self.spark, f"{staging_dir}/_pieces.json", json.dumps(manifest)
            )

    def read(self) -> DataFrame:
        """Read the current state of the whole table."""
        return self.fold(
            self._scan([p for pieces in self._pieces().values() for p in pieces])
        )

    def read_days(
        self, days: Collection[int], before: int, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows for the given epoch days, as they were before version ``before``.

        If ``keys`` is given, the rows are filtered by a semi join on all of its columns.
        """
        manifest = self._pieces(before)
        weeks = {_UNDATED_PARTITION, *(f"week={day // 7}" for day in days)}
        pieces = [piece for week in sorted(weeks) for piece in manifest.get(week, ())]
        days_sql = ", ".join(map(str, sorted(days))) or "NULL"
        df = self._scan(pieces, where=f"day IS NULL OR day IN ({days_sql})")
        return self.fold(
            df if keys is None else df.join(keys, keys.columns, "left_semi")
        )

    def changes_of(self, version: int) -> DataFrame:
        """Read the changes committed in ``version``."""
        return self._scan([(version, "changes")]).drop("week")

    def _pieces(self, before: int | None = None) -> dict[str, list]:
        """Load the manifest, which maps each week to its pieces as (version, relative path)."""
        versions = self.folder.versions(before)
        if not versions:
            return {}
        manifest_path = f"{self.folder.location(versions[-1])}/_pieces.json"
        return json.loads(filesystem.read_text(self.spark, manifest_path))

    def _scan(
        self, pieces: Sequence[tuple[int, str]], where: str = "true"
    ) -> DataFrame:
        paths = (
            f"{self.folder.location(version)}/{subpath}" for version, subpath in pieces
        )
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .filter(where)
            .drop("day")
        )

"""Keyed merge-on-read tables that accept changes without a full rewrite.

A commit writes only the changed rows, and a read merges them into the latest full copy. Every
sixteenth version is a full copy, which bounds the cost of a read and lets older versions expire.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalflow.operators.ranking import latest_per_key
from pedalflow.storage.versions import VersionedFolder

FULL_COPY_EVERY = 16


class KeyedTable(ABC):
    """A table that stores changes by ``key`` in versions numbered consecutively from 0."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str | None,
    ):
        self.folder = VersionedFolder(spark, path, schema)
        self.key = list(key)

    def commit(self, changes: DataFrame, version: int | None = None) -> None:
        """Commit changes, at most one per key. Committing an existing version has no effect."""
        version = self.folder.next_version() if version is None else version
        if version > 0 and version % FULL_COPY_EVERY == 0:
            versioned_changes = changes.withColumn("version", F.lit(version))
            changes = self._fold(self.read(before=version), versioned_changes)
        self.folder.write(changes, version)

    def read(
        self, before: int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read the current state of the table, or its state before version ``before``.

        ``where`` is pushed down to the scan, before the merge, so that Parquet can skip files. If
        it matches one version of a row, it must match every version that the merge needs.
        """
        versions = self.folder.versions(before)
        base_version = max(versions, default=0) // FULL_COPY_EVERY * FULL_COPY_EVERY
        to_read = [version for version in versions if version >= base_version]
        base = self.folder.read(to_read[:1]).filter(where).drop("version")
        return (
            self._fold(base, self.folder.read(to_read[1:]).filter(where))
            if to_read[1:]
            else base
        )

    def written_in(self, version: int) -> DataFrame:
        """Read the rows stored in one version: its changes, or all rows if it is a full copy."""
        return self.folder.read([version]).drop("version")

    @abstractmethod
    def _fold(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge ``changes``, which have a ``version`` column, into ``base``."""


class UpsertTable(KeyedTable):
    """A keyed table that upserts each change by key. Keys must not be null."""

    def _fold(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        latest = latest_per_key(changes, self.key, ["version"]).drop("version")
        return (
            base.join(changes, self.key, "left_anti")
            .unionByName(latest)
            .select(base.columns)
        )


class SumTable(KeyedTable):
    """A keyed table that merges changes by summing every non-key column per key."""

    def _fold(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in base.columns if name not in self.key
        ]
        return base.unionByName(changes.drop("version")).groupBy(self.key).agg(*sums)

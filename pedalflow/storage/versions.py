"""Atomic, versioned Parquet writes.

Every write goes to a hidden staging directory that is then renamed to ``version=N``. Readers never
see partial output from a failed job, a retry cannot write the same version twice, and no job
overwrites files that another is reading. Like Spark's streaming checkpoints, this requires a file
system with atomic renames and a single writer per directory.

Output replaced by a rerun is archived under ``_superseded``, which Parquet readers ignore, so the
table holds one copy and a bad run can still be rolled back. This module never deletes the archive.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pedalflow.storage import filesystem

_PREFIX = "version="


@dataclass(frozen=True)
class VersionedFolder:
    """A directory of numbered Parquet versions. Reading it while empty requires a ``schema``."""

    spark: SparkSession
    path: str
    schema: StructType | str | None = None

    def location(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.path}/{_PREFIX}{version}"

    def versions(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order, optionally only those below ``before``."""
        names = filesystem.list_names(self.spark, self.path)
        versions = (
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )
        return sorted(
            version for version in versions if before is None or version < before
        )

    def next_version(self) -> int:
        """Return the next version number, starting from 0."""
        return max(self.versions(), default=-1) + 1

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield a staging path and, on success, commit it as ``version`` (by default the next).

        An existing version is left unchanged, which makes retries idempotent.
        """
        target = self.location(self.next_version() if version is None else version)
        with filesystem.temporary_folder(
            self.spark, self.path, "_pending"
        ) as staging_dir:
            yield staging_dir
            if not filesystem.exists(self.spark, target):
                filesystem.move(self.spark, staging_dir, target)

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a DataFrame as one version."""
        with self.writing(version) as path:
            df.write.partitionBy(*partition_by).parquet(path)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write a DataFrame as the next version, then archive all earlier versions."""
        self.write(df, partition_by=partition_by)
        for version in self.versions()[:-1]:
            _move_superseded_partition(self.spark, self.path, f"{_PREFIX}{version}")

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (all by default), with a ``version`` column."""
        versions = self.versions() if versions is None else versions
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        if versions:
            df = reader.option("basePath", self.path).parquet(
                *map(self.location, versions)
            )
        elif self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        else:
            df = reader.parquet().limit(0)
        # Partition discovery only adds the column if there is at least one file.
        return df if "version" in df.columns else df.withColumn("version", F.lit(0))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version, for directories where each version replaces the previous one."""
        return self.read(self.versions(before)[-1:]).drop("version")


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the top-level partitions of a plain Parquet directory that have rows in ``df``.

    All partitions are staged before any is swapped in. A failure between the two renames of a swap
    leaves that partition missing until the next run, but never duplicated or partially written.
    """
    spark = df.sparkSession
    with filesystem.temporary_folder(spark, path, "_pending") as staging_dir:
        df.write.partitionBy(*partition_by).parquet(staging_dir)
        for name in filesystem.list_names(spark, staging_dir):
            if name.startswith(f"{partition_by[0]}="):
                if filesystem.exists(spark, f"{path}/{name}"):
                    _move_superseded_partition(spark, path, name)
                filesystem.move(spark, f"{staging_dir}/{name}", f"{path}/{name}")


def _move_superseded_partition(
    spark: SparkSession, table_dir: str, partition: str
) -> None:
    timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    archive_dir = filesystem.unique_path(f"{table_dir}/_superseded", timestamp)
    filesystem.move(spark, f"{table_dir}/{partition}", f"{archive_dir}/{partition}")

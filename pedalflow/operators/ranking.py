"""Ranking and deduplication of rows within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName


def hash_partitioned_window(
    df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Return ``df`` with a ``_hash`` of ``key``, and a window partitioned by ``_hash`` and ``key``.

    Spark's sort compares an eight-byte prefix of the first column before comparing full rows. IDs
    with a common prefix or a low-cardinality leading key defeat that optimisation; a hash does not.
    """
    return df.withColumn("_hash", F.xxhash64(*key)), Window.partitionBy("_hash", *key)


def with_rank(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[ColumnOrName],
    name: str = "rank",
) -> DataFrame:
    """Add a 1-based row number per group. Each group is sorted by one task, so aggregate first."""
    return df.withColumn(
        name, F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order))
    )


def top_k(
    df: DataFrame, partition_by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle, so
    groups may be of any size.
    """
    return with_rank(df, partition_by, order).filter(f"rank <= {k}")


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row in ``order``. Skew-safe, like :func:`top_k`."""
    hashed, window = hash_partitioned_window(df, key)
    row_number = F.row_number().over(window.orderBy(*map(F.desc, order)))
    return (
        hashed.withColumn("_age", row_number).filter("_age = 1").drop("_hash", "_age")
    )


def preview(
    df: DataFrame, num_rows: int, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the first rows by ``order_by``, or arbitrary rows if omitted, without a full sort."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)

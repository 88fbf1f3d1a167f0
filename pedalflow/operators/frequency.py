"""Frequency counts and shares of group totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName


def value_counts(df: DataFrame, *keys: ColumnOrName, name: str = "rides") -> DataFrame:
    """Count rows per combination of ``keys``, including nulls. With no keys, count all rows."""
    return df.groupBy(*keys).agg(F.expr(f"count(*) AS {name}"))


def sums(*columns: str) -> list[Column]:
    """Build a sum aggregate for each column that keeps its name and returns 0 instead of null."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def with_share(
    counts: DataFrame,
    value: ColumnOrName,
    partition_by: Sequence[str],
    name: str = "share",
) -> DataFrame:
    """Add each row's fraction of its group's total. Intended for pre-aggregated input."""
    total = F.sum(value).over(Window.partitionBy(*partition_by))
    return counts.withColumn(name, F.try_divide(value, total))


def with_zero_counts(counts: DataFrame, key: str, expected_keys: Sequence) -> DataFrame:
    """Add a zero count for each expected key missing from a table of ``key`` and ``rides``."""
    zeros = counts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(expected_keys))).alias(key), F.lit(0).alias("rides")
    )
    return counts.unionByName(zeros).groupBy(key).agg(*sums("rides"))


def column_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``field, value, rides`` counts for each of ``columns``, with values cast to string."""
    stack_args = ", ".join(f"'{name}', CAST({name} AS string)" for name in columns)
    unpivoted = df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (field, value)")
    return value_counts(unpivoted, "field", "value")

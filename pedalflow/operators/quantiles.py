"""Exact integer quantiles computed from value counts.

Spark's ``median`` and ``percentile`` hold a group's values in one in-memory buffer. This module
counts values across all tasks first, reducing a group of any size to one row per distinct value,
and then uses a window that can spill to disk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName, as_column
from pedalflow.operators.frequency import value_counts


def distribution(df: DataFrame, key: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Return one row per key and ``value``, with its row count as ``weight``.

    ``through`` and ``total`` are the cumulative and total counts of the key's non-null values.
    Group the result by ``key`` to apply this module's aggregates, which read those columns.
    """
    counts = value_counts(df, *key, as_column(value).alias("value"), name="weight")
    non_null_count = F.expr("sum(IF(value IS NULL, 0, weight))")
    ordered_window = Window.partitionBy(*key).orderBy("value")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "through": non_null_count.over(running_window),
            "total": non_null_count.over(full_window),
        }
    )


def _value_at(position: str) -> str:
    return f"min(IF(through > {position}, value, NULL))"


def quantile(fraction: float) -> Column:
    """Return a quantile of a :func:`distribution`, interpolated between the two nearest values."""
    position = f"{fraction}D * (total - 1)"
    lower = _value_at(f"floor({position})")
    upper = _value_at(f"ceil({position})")
    return F.expr(
        f"{lower} + (double({upper}) - {lower}) * max({position} - floor({position}))"
    )


def lower_median() -> Column:
    """Return the middle value of a :func:`distribution`, or the lower one for an even count."""
    return F.expr(_value_at("(total - 1) DIV 2"))

"""Projection helpers for columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expr`` only once per row.

    Predicate pushdown inlines a projected expression into the filter, repeating work such as
    parsing for every reference. Spark cannot push a filter below the generator that produces its
    column, so ``explode`` acts as an optimisation barrier.
    """
    return df.withColumn(name, F.explode(F.array(expr)))

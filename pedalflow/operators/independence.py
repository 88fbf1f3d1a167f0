"""Pearson's chi-square test of independence."""

from math import exp, lgamma, log, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.storage.workspace import materialize_with_metrics


def chi_square_tests(
    counts: DataFrame, key: str, confidence: float = 0.95
) -> DataFrame:
    """Test, for each ``key``, whether two groups have the same distribution over categories.

    ``counts`` is a contingency table with a row per category and the group counts in ``one`` and
    ``other``. The result has ``total, categories, chi_square, cramers_v, differs``; the last three
    are null unless both groups and at least two categories are present.
    """
    observed = F.col("one")
    row_total = F.col("one") + F.col("other")
    key_window = Window.partitionBy(key)
    share = F.col("share")
    contribution = F.try_divide(
        (observed - row_total * share) ** 2, row_total * share * (1 - share)
    )
    results, metrics = materialize_with_metrics(
        counts.withColumn(
            "share",
            F.sum(observed).over(key_window) / F.sum(row_total).over(key_window),
        )
        .groupBy(key)
        .agg(
            F.sum(row_total).alias("total"),
            F.count("*").alias("categories"),
            F.when(F.count("*") > 1, F.sum(contribution)).alias("chi_square"),
        ),
        sizes=F.collect_set("categories"),
    )
    critical_value = F.lit(None)
    for num_categories in set(metrics["sizes"]) - {1}:
        quantile = chi_square_quantile(confidence, num_categories - 1)
        critical_value = F.when(
            F.col("categories") == num_categories, quantile
        ).otherwise(critical_value)
    return results.withColumns(
        {
            "cramers_v": F.expr("sqrt(chi_square / total)"),
            "differs": F.col("chi_square") > critical_value,
        }
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse chi-square CDF for ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, dof + 12 * sqrt(dof) + 60
    for _ in range(60):
        middle = (low + high) / 2
        too_low = _chi_square_cdf(middle, dof) < probability
        low, high = (middle, high) if too_low else (low, middle)
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the CDF via the power series of the regularised lower incomplete gamma function."""
    x, shape = value / 2, dof / 2
    term = total = exp(shape * log(x) - x - lgamma(shape + 1))
    while term > total * 1e-17:
        shape += 1
        term *= x / shape
        total += term
    return total

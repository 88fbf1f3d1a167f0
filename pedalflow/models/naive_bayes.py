"""Naive Bayes over categorical features of any cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.skew import find_hot_keys, skew_safe_lookup
from pedalflow.storage.workspace import materialize, materialize_with_metrics


@dataclass(frozen=True)
class NaiveBayes:
    """Classifier that stores class counts per feature value in a table and scores rows by joins.

    Each value's class distribution is smoothed towards ``priors`` with a pseudo-count of
    ``smoothing``. Rare values thus contribute little and unseen ones nothing, regardless of class
    imbalance.
    """

    features: Sequence[str]
    priors: Sequence[float]
    counts: DataFrame
    smoothing: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        label: str,
        classes: Sequence[int],
        features: Sequence[str],
        smoothing: float = 100.0,
    ) -> "NaiveBayes":
        """Count the ``classes`` of ``label`` for each value of each SQL feature in one pass."""
        count_exprs = [
            F.expr(f"count_if(label = {code}) AS n{i}")
            for i, code in enumerate(classes)
        ]
        exploded = df.selectExpr(f"{label} AS label", _explode_feature_hashes(features))
        counts, totals = materialize_with_metrics(
            exploded.groupBy("clue").agg(*count_exprs),
            **{f"n{i}": F.expr(f"coalesce(sum(n{i}), 0)") for i in range(len(classes))},
        )
        class_sizes = [totals[f"n{i}"] / len(features) + 1 for i in range(len(classes))]
        return cls(
            features,
            [size / sum(class_sizes) for size in class_sizes],
            counts,
            smoothing,
        )

    def with_evidence(self, df: DataFrame) -> DataFrame:
        """Add ``evidence``: each class's log lift over its prior, summed across the row's features.

        ``df`` is scanned twice; the first pass finds the feature values that are hot keys.
        """
        class_indices = range(len(self.priors))
        total = " + ".join(f"n{i}" for i in class_indices)
        log_lifts = ", ".join(
            f"ln((n{i} / {prior!r}D + {self.smoothing}D) / ({total} + {self.smoothing}D))"
            for i, prior in enumerate(self.priors)
        )
        lift_lookup = self.counts.selectExpr("clue", f"array({log_lifts}) AS lift")
        hot_keys = materialize(
            find_hot_keys(
                df.selectExpr(_explode_feature_hashes(self.features)), ["clue"]
            )
        )
        scored = df
        for index, feature in enumerate(self.features):
            hashed = scored.withColumn("clue", F.expr(_hash_feature(index, feature)))
            joined = skew_safe_lookup(hashed, lift_lookup, ["clue"], hot_keys)
            scored = joined.withColumnRenamed("lift", f"lift{index}")
        lift_sums = [
            " + ".join(
                f"coalesce(lift{index}[{i}], 0)" for index in range(len(self.features))
            )
            for i in class_indices
        ]
        return scored.selectExpr(
            *df.columns, f"array({', '.join(lift_sums)}) AS evidence"
        )

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``: the class posteriors, which are positive and sum to 1."""
        class_indices = range(len(self.priors))
        odds = [
            f"{self.priors[i]!r}D * exp(evidence[{i}]) AS odds{i}"
            for i in class_indices
        ]
        total = " + ".join(f"odds{i}" for i in class_indices)
        posteriors = ", ".join(f"odds{i} / ({total})" for i in class_indices)
        scored = self.with_evidence(df).selectExpr(*df.columns, *odds)
        return scored.selectExpr(*df.columns, f"array({posteriors}) AS probabilities")


def _explode_feature_hashes(features: Sequence[str]) -> str:
    hashes = ", ".join(
        _hash_feature(index, feature) for index, feature in enumerate(features)
    )
    return f"explode(array({hashes})) AS clue"


def _hash_feature(index: int, feature: str) -> str:
    """Build SQL that hashes a feature's index and value (any type, or null) to a 64-bit key."""
    return f"xxhash64('feature {index}', {feature})"

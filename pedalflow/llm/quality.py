"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size
linear model. Each partition computes partial sums of the normal equations, so training uses every
labelled row while collecting only one small matrix to the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName
from pedalflow.llm.batches import (
    limit_batch_bytes,
    list_array,
    lists_to_matrix,
    iter_text_chunks,
)
from pedalflow.llm.text_statistics import STATISTICS, text_statistics
from pedalflow.storage.workspace import materialize_with_metrics

_MIN_DEVIATION = 0.02
_CALIBRATION_STEPS = 1_000
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel, plus an intercept term.

    The kernel does not extrapolate beyond the training data, so statistics are first clipped to
    ``[lowest, highest]``. A text longer than any training example is treated like the longest one.
    """

    lowest: np.ndarray
    highest: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, lowest, highest, scales: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample about ``num_features`` features for the kernel ``exp(-|(x - y) / scales|^2 / 2)``."""
        directions = np.random.default_rng(seed).standard_normal(
            (len(scales), num_features // 2)
        )
        return cls(lowest, highest, directions / scales[:, None])

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = np.clip(statistics, self.lowest, self.highest) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights with an isotonic calibration curve defined by ``knots, rates``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    rates: np.ndarray

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability of label 1, with a small raw-score term to break calibration ties."""
        raw_scores = self.features(statistics) @ self.weights
        calibrated = np.interp(raw_scores, self.knots, self.rates)
        return calibrated + _TIE_BREAK * ((1 + np.tanh(raw_scores)) / 2 - calibrated)

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty text."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            scores = [
                self.probabilities(text_statistics(chunk))
                for _, chunk in iter_text_chunks(texts)
            ]
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return quality(text)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    num_features: int = 384,
    bandwidth: float = 4.0,
    reg_param: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on every document for which ``labels`` has a ``label`` of 0 or 1.

    Features come from the text only. ``bandwidth`` is the kernel bandwidth in standard deviations
    of each statistic. Calibration uses leave-one-out scores, which ridge regression gives in closed
    form, so it needs no holdout set and is not biased by overfitting.

    Other labels and null ids are ignored. Duplicate rows count once, and a document with both labels
    counts once for each. With no labelled data, every text scores 0.5. Other columns are ignored.
    """
    limit_batch_bytes(docs.sparkSession)
    doc_labels = labels.select(
        F.col(key).alias("id"), F.col(label).cast("double").alias("label")
    )
    doc_stats = docs.select(
        F.col(key).alias("id"), _compute_text_features(text).alias("statistics")
    )
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    examples, metrics = materialize_with_metrics(
        doc_stats.distinct()
        .join(doc_labels.filter("label IN (0, 1)").distinct(), "id")
        .drop("id"),
        lowest=F.array(*(F.coalesce(F.min(col), F.lit(0.0)) for col in stat_cols)),
        highest=F.array(*(F.coalesce(F.max(col), F.lit(0.0)) for col in stat_cols)),
        spread=F.array(
            *(F.greatest(F.stddev_pop(col), F.lit(_MIN_DEVIATION)) for col in stat_cols)
        ),
    )
    lowest, highest, stddev = (
        np.array(list(metrics[k])) for k in ("lowest", "highest", "spread")
    )
    feature_map = FourierFeatures.draw(
        lowest, highest, bandwidth * stddev, num_features, seed
    )
    equations = _normal_equations(examples, feature_map)
    gram_inverse = np.linalg.inv(
        equations[:, :-1] + reg_param * np.eye(feature_map.size)
    )
    weights = gram_inverse @ equations[:, -1]
    return QualityModel(
        feature_map, weights, *_calibrate(examples, feature_map, weights, gram_inverse)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` between 0 and 1 and a ``predicted`` label, which is 1 when ``score >= 0.5``.

    Rows are scored independently without a shuffle, including those with null or empty text. The
    two output columns are overwritten if present; other columns pass through.
    """
    limit_batch_bytes(docs.sparkSession)
    scored = docs.withColumn("score", model.score(text))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Keep the rows that :func:`score_quality` predicts to be high quality, adding no columns."""
    limit_batch_bytes(docs.sparkSession)
    return docs.filter(model.score(text) >= 0.5)


def isotonic_fit(rates: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a weighted, non-decreasing least-squares curve to ``rates`` by pooling adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for rate, weight in zip(rates, weights):
        length = 1
        while pools and pools[-1][0] >= rate:
            last_rate, last_weight, last_length = pools.pop()
            rate = (rate * weight + last_rate * last_weight) / (weight + last_weight)
            weight = weight + last_weight
            length = length + last_length
        pools.append((rate, weight, length))
    return np.repeat([pool[0] for pool in pools], [pool[2] for pool in pools])


def _compute_text_features(text: str) -> Column:
    @F.arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        chunk_stats = [
            text_statistics(chunk).reshape(-1) for _, chunk in iter_text_chunks(texts)
        ]
        values = np.concatenate([np.empty(0), *chunk_stats])
        return list_array(values, np.full(len(texts), len(STATISTICS)))

    return compute_statistics(text)


def _normal_equations(examples: DataFrame, feature_map: FourierFeatures) -> np.ndarray:
    """Compute ``[Z^T Z | Z^T y]`` for labels of -1 and 1, partitioning the reduction by matrix row."""
    shape = feature_map.size, feature_map.size + 1
    schema = "line long, sums array<double>"

    def to_record_batch(sums: np.ndarray) -> pa.RecordBatch:
        row_indices = np.flatnonzero(sums.any(axis=1))
        values = list_array(
            sums[row_indices].reshape(-1), np.full(len(row_indices), shape[1])
        )
        return pa.record_batch({"line": row_indices, "sums": values})

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = feature_map(
                lists_to_matrix(batch["statistics"], len(STATISTICS))
            )
            sums[:, :-1] += features.T @ features
            sums[:, -1] += features.T @ (2 * batch["label"].to_numpy() - 1)
        yield to_record_batch(sums)

    def merge_sums(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(shape)
        for batch in batches:
            np.add.at(
                sums, batch["line"].to_numpy(), lists_to_matrix(batch["sums"], shape[1])
            )
        return sums

    partial_sums = examples.mapInArrow(compute_partial_sums, schema).repartition("line")
    totals = partial_sums.mapInArrow(
        lambda batches: iter([to_record_batch(merge_sums(batches))]), schema
    )
    return merge_sums(totals.toArrow().to_batches())


def _calibrate(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve that maps leave-one-out scores, binned on a fixed grid, to the labels."""

    @F.arrow_udf("long")
    def bin_loo_scores(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(lists_to_matrix(statistics, len(STATISTICS)))
        leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
        loo_scores = (features @ weights - leverage * (2 * labels.to_numpy() - 1)) / (
            1 - leverage
        )
        return pa.array(
            np.rint(np.clip(loo_scores, -2, 2) * _CALIBRATION_STEPS).astype(np.int64)
        )

    bin_stats = (
        examples.select(bin_loo_scores("statistics", "label").alias("step"), "label")
        .groupBy("step")
        .agg(F.avg("label"), F.count("*"))
        .collect()
    )
    bins, rates, counts = np.array(sorted(bin_stats) or [(0, 0.5, 1)]).T
    return bins / _CALIBRATION_STEPS, isotonic_fit(rates, counts)

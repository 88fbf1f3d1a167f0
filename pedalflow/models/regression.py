"""Single-pass linear and logistic regression."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Terms count as collinear when their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class LinearFit:
    """A linear model over named SQL ``terms``. ``unique`` is false if the fit is rank-deficient."""

    terms: Mapping[str, str]
    intercept: float
    slopes: Mapping[str, float]
    observations: int
    unique: bool

    def predict(self) -> Column:
        """Return the prediction as an expression over the columns that the terms reference."""
        weighted_terms = [
            f"{self.slopes[name]!r}D * double({sql})"
            for name, sql in self.terms.items()
        ]
        return F.expr(" + ".join([f"{self.intercept!r}D", *weighted_terms]))


def fit_linear(df: DataFrame, target: str, terms: Mapping[str, str]) -> LinearFit:
    """Regress the SQL expression ``target`` on an intercept and ``terms``. None may be null.

    Spark computes means and covariances, which are numerically stable far from zero. Unlike MLlib's
    solver, this one flags constant or collinear terms instead of silently picking a solution.
    """
    exprs = [f"double({sql})" for sql in (*terms.values(), target)]
    pairs = list(combinations_with_replacement(range(len(exprs)), 2))
    count, means, covariances = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({expr})' for expr in exprs)})",
        f"array({', '.join(f'covar_pop({exprs[i]}, {exprs[j]})' for i, j in pairs)})",
    ).first()
    if not count:
        return LinearFit(terms, 0.0, dict.fromkeys(terms, 0.0), 0, unique=False)

    cov_matrix = np.zeros((len(exprs), len(exprs)))
    for (i, j), covariance in zip(pairs, covariances):
        cov_matrix[i, j] = cov_matrix[j, i] = covariance
    std = np.sqrt(np.diag(cov_matrix)[:-1])
    std[std == 0] = 1
    correlations = cov_matrix[:-1, :-1] / np.outer(std, std)
    scaled_slopes, _, rank, _ = np.linalg.lstsq(
        correlations, cov_matrix[:-1, -1] / std, rcond=_COLLINEARITY_TOLERANCE
    )
    slopes = scaled_slopes / std
    intercept = float(means[-1] - slopes @ means[:-1])
    return LinearFit(
        terms, intercept, dict(zip(terms, slopes.tolist())), count, rank == len(terms)
    )


def fit_logistic(df: DataFrame, outcome: Column, score: Column) -> Column:
    """Return the probability of a boolean ``outcome`` from a logistic regression on ``score``.

    Outcome counts are collected per value, so ``score`` must have low cardinality. A small L2
    penalty keeps the weights finite under perfect separation and gives 0.5 for empty input.
    """
    counts = df.groupBy(score).agg(F.count("*"), F.count_if(outcome)).collect()
    scores, trials, successes = np.array(sorted(counts), float).reshape(-1, 3).T
    design = np.column_stack([np.ones(len(scores)), scores])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (trials * probs * (1 - probs)) @ design + np.eye(2)
        weights += np.linalg.solve(
            hessian, design.T @ (successes - trials * probs) - weights
        )
    intercept, slope = weights.tolist()
    return (1 + F.tanh((intercept + slope * score) / 2)) / 2

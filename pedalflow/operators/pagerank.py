"""Weighted PageRank using iterative joins and aggregations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.storage.workspace import materialize, materialize_with_metrics

_STEPS_PER_PASS = 5

# Aitken extrapolation: the multiple of the last score change that minimises the residual.
_CHANGE = "(score - previous)"
_BEND = "(score - 2 * previous + earlier)"
_EXTRAPOLATION_FACTOR = (
    f"coalesce(try_divide(-sum({_CHANGE} * {_BEND}), sum({_BEND} * {_BEND})), 0)"
)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank from ``src, dst, weight`` edges and return ``node, score``.

    Scores sum to 1, and dangling nodes distribute their score evenly over all nodes. Iteration
    stops when one step's L1 change is within ``tolerance`` relative to the total score.
    Extrapolating between passes roughly halves the steps on a graph of loosely connected clusters.
    It is skipped after a pass with too little improvement, as plain iteration always converges.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, src, double(weight), dst, 0D) AS (src, weight)"
    )
    nodes, graph_metrics = materialize_with_metrics(
        endpoints.groupBy("src").agg(F.sum("weight").alias("outflow")),
        dead_ends=F.expr("coalesce(avg(int(outflow = 0)), 0)"),
    )

    # Zero-weight self-loops preserve each node's own row through every aggregation.
    self_loops = nodes.selectExpr(
        "src AS node", "src AS dst", "0D AS share", "true AS own"
    )
    normalised = edges.join(nodes, "src").selectExpr(
        "src", "dst", "weight / outflow", "false"
    )
    transitions = materialize(self_loops.union(normalised))

    # Keep the uniform term (teleportation and dangling nodes) constant to avoid a global sum per
    # step. This only scales the result, which is normalised at the end.
    base_score = 1 - damping + damping * graph_metrics["dead_ends"]
    score_aggs = [
        F.expr(f"{base_score}D + {damping}D * sum(score * share) AS score"),
        F.expr("sum(IF(own, score, 0)) AS previous"),
        F.expr("sum(IF(own, previous, 0)) AS earlier"),
    ]

    scores = nodes.selectExpr("src AS node", "1D AS score", "1D AS previous")
    min_residual = math.inf
    while True:
        for _ in range(_STEPS_PER_PASS):
            scores = (
                transitions.join(scores, "node")
                .groupBy(F.expr("dst AS node"))
                .agg(*score_aggs)
            )
        scores, metrics = materialize_with_metrics(
            scores,
            total=F.sum("score"),
            moved=F.expr(f"sum(abs({_CHANGE}))"),
            leap=F.expr(_EXTRAPOLATION_FACTOR),
        )
        if not metrics["moved"] or metrics["moved"] <= tolerance * metrics["total"]:
            return scores.select(
                "node", (F.col("score") / metrics["total"]).alias("score")
            )
        if metrics["moved"] < damping * min_residual:
            min_residual = metrics["moved"]
            scores = scores.withColumn(
                "score", F.col("score") + metrics["leap"] * F.expr(_CHANGE)
            )

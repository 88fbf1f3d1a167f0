"""Shortest paths by iterative edge relaxation (Bellman-Ford)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.storage.workspace import materialize, materialize_with_metrics

_STEPS_PER_PASS = 4


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``node, cost, hops`` for every node reachable from any ``node`` in ``sources``.

    Edges are ``src, dst, cost`` with non-negative integer costs. ``hops`` is the smallest edge
    count among the minimum-cost paths. Path length is unbounded: each step expands only the nodes
    that improved in the previous step, until none improves.
    """
    paths = materialize(
        sources.selectExpr("node", "0L AS cost", "0 AS hops", "true AS improved")
    )

    # Zero-cost self-loops carry each node's current best path into the next aggregation.
    edges_with_loops = edges.selectExpr(
        "stack(2, src, dst, bigint(cost), 1, dst, dst, 0L, 0) AS (node, dst, price, length)"
    )
    source_loops = paths.selectExpr("node", "node AS dst", "0L AS price", "0 AS length")
    all_edges = materialize(edges_with_loops.unionByName(source_loops).distinct())

    # Self-loops win ties, so a node is marked as improved only by a strictly better path.
    best_path = F.expr(
        "min(struct(cost + price AS cost, hops + length AS hops, length > 0 AS improved)) AS path"
    )
    while True:
        for _ in range(_STEPS_PER_PASS):
            candidates = all_edges.join(paths, "node").filter("improved OR length = 0")
            paths = (
                candidates.groupBy("dst")
                .agg(best_path)
                .selectExpr("dst AS node", "path.*")
            )
        paths, metrics = materialize_with_metrics(
            paths, improved=F.count_if("improved")
        )
        if not metrics["improved"]:
            return paths.drop("improved")

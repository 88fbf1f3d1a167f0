"""Modularity-based community detection that alternates community merges and single-node moves.

Merging follows the greedy method of Clauset, Newman and Moore (2004) on a graph of communities (the
``zone`` column) that is contracted after every step. While there are many communities, each step
applies the top half of the merges as a batch. The final merges have a large effect on the result,
so they are applied one at a time, highest gain first.

Every step increases modularity, and the search ends only when no merge or move improves it. Results
are deterministic because all choices depend on integer weights and hashes. Edges are only joined
and aggregated; the single-partition ranking of merges handles one row per community.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.operators.frequency import sums
from pedalflow.operators.ranking import with_rank
from pedalflow.storage.workspace import materialize, materialize_with_metrics

_SINGLE_MERGE_THRESHOLD = 14
_GAIN_TOLERANCE = 1e-14


def find_communities(edges: DataFrame) -> DataFrame:
    """Return ``node, degree, community, modularity`` for undirected ``src, dst, weight`` edges.

    The input must have no self-loops. Each community is labelled with its minimum node id.
    """
    # Add zero-weight self-loops so that a node's current community is always a candidate.
    directed_edges = edges.selectExpr(
        """stack(4, src, dst, bigint(weight), dst, src, bigint(weight), src, src, 0L, dst, dst, 0L)
           AS (node, other, weight)"""
    )
    adjacency, metrics = materialize_with_metrics(
        directed_edges.groupBy("node", "other").agg(*sums("weight")),
        volume=F.sum("weight"),
    )
    volume = float(metrics["volume"] or 1)
    degrees = adjacency.groupBy("node").agg(F.sum("weight").alias("degree"))
    membership = materialize(degrees.selectExpr("node", "degree", "node AS zone"))

    modularity = 0.0
    while (merged := _merge_communities(adjacency, membership, volume)) is not None:
        membership, modularity = _move_nodes(adjacency, merged, volume)
    labels = membership.groupBy("zone").agg(F.min("node").alias("community"))
    labelled = membership.join(labels, "zone")
    return labelled.select(
        "node", "degree", "community", F.lit(modularity).alias("modularity")
    )


def _join_edge_communities(adjacency: DataFrame, membership: DataFrame) -> DataFrame:
    """Add each edge's source (``zone``) and destination (``target``) community, and their sizes."""
    size = F.sum("degree").over(Window.partitionBy("zone"))
    with_sizes = materialize(membership.withColumn("size", size))
    targets = with_sizes.selectExpr(
        "node AS other", "zone AS target", "size AS target_size"
    )
    return adjacency.join(with_sizes, "node").join(targets, "other")


def _merge_communities(
    adjacency: DataFrame, membership: DataFrame, volume: float
) -> DataFrame | None:
    """Merge until modularity stops improving. Return the membership, or None if nothing merged."""
    community_edges = _join_edge_communities(adjacency, membership)
    for step in itertools.count():
        pairs = community_edges.filter("zone <> target").groupBy(
            "zone", "size", "target", "target_size"
        )
        community_edges = materialize(pairs.agg(*sums("weight")))
        merges, metrics = materialize_with_metrics(
            _choose_merges(community_edges, volume, step), zones=F.count("*")
        )
        if not metrics["zones"]:
            return membership if step else None
        community_edges = _apply_merges(community_edges, merges, "zone", "size")
        community_edges = _apply_merges(
            community_edges, merges, "target", "target_size"
        )
        membership = _apply_merges(membership, merges, "zone")


def _apply_merges(
    df: DataFrame, merges: DataFrame, id_col: str, size_col: str | None = None
) -> DataFrame:
    updates = {id_col: F.coalesce("host", id_col)} | (
        {size_col: F.coalesce("total", size_col)} if size_col else {}
    )
    joined = df.join(merges.withColumnRenamed("zone", id_col), id_col, "left")
    return joined.withColumns(updates).drop("host", "total")


def _choose_merges(community_edges: DataFrame, volume: float, step: int) -> DataFrame:
    """Map each ``zone`` merging in this step, targets included, to its ``host`` and ``total`` size."""
    # The pair hash is a tie-breaker that is symmetric but varies along a chain of equal gains.
    gains = community_edges.selectExpr(
        "*",
        f"weight * {volume}D - double(size) * target_size AS gain",
        "xxhash64(least(zone, target), greatest(zone, target)) AS pair",
    )
    candidates = (
        gains.filter("gain > 0")
        .groupBy("zone", "size")
        .agg(F.expr("max(struct(gain, pair, target, target_size)) AS best"))
        .selectExpr("zone", "size", "best.*", "count(*) OVER () AS zones")
        .selectExpr("*", "count(zones) OVER (PARTITION BY pair) = 2 AS mutual")
        .filter(
            "NOT mutual OR size < target_size OR size = target_size AND zone < target"
        )
    )
    gain_order = [F.desc("gain"), "pair"]
    selected = with_rank(
        _resolve_merge_conflicts(candidates, step), [], gain_order
    ).filter(f"rank <= greatest(1, ceil((zones - {_SINGLE_MERGE_THRESHOLD}) / 2))")
    # Earlier merges enlarge the target, so keep a later merge only if its gain is still positive.
    target_window = Window.partitionBy("target")
    preceding_size = F.sum("size").over(target_window.orderBy("rank")) - F.col("size")
    return (
        selected.withColumn("earlier", preceding_size)
        .filter("gain > double(size) * earlier")
        .withColumn("total", F.col("target_size") + F.sum("size").over(target_window))
        .selectExpr("explode(array(zone, target)) AS zone", "target AS host", "total")
        .distinct()
    )


def _resolve_merge_conflicts(candidates: DataFrame, step: int) -> DataFrame:
    """Filter merges so that no community is both a source and a target. On conflict, a hash picks
    the role, except that the source of a mutual best match always remains a source."""
    prefers_source = f"mutual OR pmod(xxhash64(zone, {step}), 2) = 0"
    over_community = "OVER (PARTITION BY party)"
    is_source = f"any(guest AND ({prefers_source})) {over_community} OR every(guest) {over_community}"
    return (
        candidates.selectExpr(
            "*", "stack(2, zone, true, target, false) AS (party, guest)"
        )
        .selectExpr(*candidates.columns, f"guest = ({is_source}) AS agreed")
        .groupBy(candidates.columns)
        .agg(F.expr("every(agreed) AS agreed"))
        .filter("agreed")
    )


def _move_nodes(
    adjacency: DataFrame, membership: DataFrame, volume: float
) -> tuple[DataFrame, float]:
    """Move nodes until modularity stops improving, and return the membership and its modularity.

    Simultaneous moves can cancel out each other's gain. Such a batch is discarded and retried with
    the top half of its moves, down to a single move, which always improves modularity.
    """
    moves, metrics = _score_moves(adjacency, membership, volume)
    max_batch_size = metrics["movers"]
    while batch_size := min(max_batch_size, metrics["movers"]):
        trial_membership = with_rank(moves, [], [F.desc("gain"), "node"]).selectExpr(
            "node", "degree", f"IF(rank <= {batch_size}, target, zone) AS zone"
        )
        trial_moves, trial_metrics = _score_moves(adjacency, trial_membership, volume)
        if trial_metrics["modularity"] > metrics["modularity"] + _GAIN_TOLERANCE:
            moves = trial_moves
            metrics = trial_metrics
            max_batch_size = 2 * batch_size
        else:
            max_batch_size = batch_size // 2
    return moves.select("node", "degree", "zone"), metrics["modularity"]


def _score_moves(
    adjacency: DataFrame, membership: DataFrame, volume: float
) -> tuple[DataFrame, dict]:
    """Return each node's best ``target`` and ``gain``, plus ``modularity`` and a ``movers`` count."""
    size_without_node = "IF(target = zone, target_size - degree, target_size)"
    moves = (
        _join_edge_communities(adjacency, membership)
        .groupBy("node", "degree", "zone", "target", "target_size")
        .agg(*sums("weight"))
        .selectExpr(
            "*",
            f"(weight - degree / {volume}D * target_size) / {volume}D AS fit",
            f"weight * {volume}D - double(degree) * {size_without_node} AS appeal",
        )
        .groupBy("node", "degree", "zone")
        .agg(
            F.expr("max(struct(appeal, target = zone AS stays, target)) AS best"),
            F.expr("max(IF(target = zone, struct(appeal, fit), NULL)) AS own"),
        )
        .withColumn("gain", F.expr("best.appeal - own.appeal"))
        .select("node", "degree", "zone", "best.target", "own.fit", "gain")
    )
    return materialize_with_metrics(
        moves, modularity=F.sum("fit"), movers=F.expr("count_if(gain > 0)")
    )

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.skew import top_keys_by_weight, skew_safe_lookup
from pedalflow.storage.workspace import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node with an edge (``src``, ``dst``) to another node.

    Each component is labelled with its minimum node id. Each iteration rewires edges towards lower
    ids without adding any, and the iteration count is logarithmic in the longest path length.
    """
    current_edges = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    previous_fingerprint = None
    while True:
        current_edges, fingerprint = materialize_with_metrics(
            current_edges.distinct(),
            edges=F.count("*"),
            digest=F.expr("bit_xor(xxhash64(src, dst))"),
        )
        if fingerprint == previous_fingerprint or not fingerprint["edges"]:
            membership = current_edges.selectExpr(
                "explode(array(src, dst)) AS node", "dst AS component"
            )
            return membership.distinct()
        previous_fingerprint = fingerprint
        current_edges = _small_star(_large_star(current_edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the minimum node in its neighbourhood."""
    neighbours = edges.selectExpr("stack(2, src, dst, dst, dst) AS (dst, other)")
    nodes = materialize(
        neighbours.groupBy("dst").agg(
            F.min("other").alias("lowest"), F.count("*").alias("degree")
        )
    )
    hot_keys = top_keys_by_weight(nodes, ["dst"], "degree")
    return skew_safe_lookup(edges, nodes.drop("degree"), ["dst"], hot_keys).selectExpr(
        "src", "lowest AS dst"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst").alias("lowest"))
    joined = edges.join(min_neighbours, "src")
    return joined.selectExpr("IF(dst = lowest, src, dst) AS src", "lowest AS dst")

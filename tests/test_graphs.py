"""Compare the graph operators with single-machine reference implementations."""

import heapq
import random

import numpy as np
import pytest

from pedalflow.operators.communities import find_communities
from pedalflow.operators.components import connected_components
from pedalflow.operators.pagerank import pagerank
from pedalflow.operators.paths import shortest_paths
from pedalflow.plans import routes
from tests.compare import run_sql
from tests.rows import tuples

WEIGHTED_EDGES_SCHEMA = "src bigint, dst bigint, weight bigint"


def load_trip_edges(data_dir):
    query = """SELECT idunplug_station, idplug_station, count(*) FROM raw_trips
               WHERE idunplug_station <> idplug_station GROUP BY ALL"""
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


def build_adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    matrix = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        matrix[nodes.index(src), nodes.index(dst)] += weight
    return nodes, matrix


def assert_is_pagerank(result_df, edges):
    nodes, matrix = build_adjacency_matrix(edges)
    matrix[matrix.sum(axis=1) == 0] = 1
    transition_matrix = matrix / matrix.sum(axis=1, keepdims=True)
    n = len(nodes)
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
    )
    assert dict(result_df.collect()) == pytest.approx(
        dict(zip(nodes, expected)), rel=1e-7
    )


def greedy_modularity(adjacency):
    """Return the modularity reached by greedily merging the highest-gain pair of communities."""
    degree_fractions = adjacency.sum(axis=1) / adjacency.sum()
    gains = 2 * (
        adjacency / adjacency.sum() - np.outer(degree_fractions, degree_fractions)
    )
    np.fill_diagonal(gains, -np.inf)
    modularity = -(degree_fractions**2).sum()
    while gains.max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        modularity += gains.max()
        gains[target] = gains[:, target] = gains[target] + gains[source]
        gains[source] = gains[:, source] = -np.inf
    return modularity


def assert_good_communities(result_df, edges):
    nodes, matrix = build_adjacency_matrix(edges)
    adjacency = matrix + matrix.T
    result_nodes, degrees, labels, reported_modularity = map(
        np.array, zip(*tuples(result_df))
    )
    assert (
        result_nodes.tolist() == nodes
        and degrees.tolist() == adjacency.sum(axis=1).tolist()
    )
    assert all(label == result_nodes[labels == label].min() for label in labels)
    same_community = labels[:, None] == labels
    modularity = (
        (adjacency - np.outer(degrees, degrees) / adjacency.sum()) * same_community
    ).sum() / adjacency.sum()
    assert reported_modularity == pytest.approx(modularity, abs=1e-12)
    assert modularity >= 0.9 * greedy_modularity(adjacency) - 1e-12


def test_pagerank_on_sample_data(spark, sample_dir):
    assert_is_pagerank(
        routes.station_pagerank(spark, sample_dir), load_trip_edges(sample_dir)
    )


def test_pagerank_with_dangling_nodes_sources_and_closed_cycle(spark):
    edges = [
        (1, 2, 3),
        (1, 3, 1),
        (2, 1, 1),
        (4, 1, 5),
        (4, 5, 1),
        (6, 7, 1),
        (7, 6, 9),
        (2, 6, 1),
    ]
    assert_is_pagerank(
        pagerank(spark.createDataFrame(edges, WEIGHTED_EDGES_SCHEMA)), edges
    )


def test_communities_on_sample_data(spark, sample_dir):
    assert_good_communities(
        routes.station_communities(spark, sample_dir), load_trip_edges(sample_dir)
    )


def test_communities_are_deterministic_with_tied_weights(spark):
    edges = [(node, (node + 1) % 24, 1) for node in range(24)] + [(50, 51, 1)]
    edges += [(60, leaf, 1) for leaf in range(61, 70)]
    result_df = find_communities(spark.createDataFrame(edges, WEIGHTED_EDGES_SCHEMA))
    assert_good_communities(result_df, edges)
    rerun_df = find_communities(
        spark.createDataFrame(edges[::-1], WEIGHTED_EDGES_SCHEMA).repartition(3)
    )
    assert tuples(rerun_df, "node", "community") == tuples(
        result_df, "node", "community"
    )


def test_two_connected_nodes_form_one_community(spark):
    edges = [(1, 2, 4)]
    assert_good_communities(
        find_communities(spark.createDataFrame(edges, WEIGHTED_EDGES_SCHEMA)), edges
    )


def random_graph(seed):
    rng = random.Random(seed)
    node_count = rng.randint(5, 32)
    return [
        (*rng.sample(range(node_count), 2), rng.randint(1, 9))
        for _ in range(node_count * rng.randint(1, 3))
    ]


@pytest.mark.parametrize(
    "edges",
    [
        [(9, 40, 9), (9, 12, 5), (32, 40, 7)],
        [(54, 123, 3), (33, 90, 7), (33, 85, 5), (33, 54, 3), (90, 123, 6)],
        [(42, 56, 8), (70, 119, 3), (42, 70, 3), (42, 148, 3)]
        + [(56, 119, 9), (56, 130, 7), (56, 148, 1), (42, 58, 5)],
        *map(random_graph, range(1, 6)),
    ],
)
def test_modularity_is_comparable_to_greedy_baseline_on_small_weighted_graphs(
    spark, edges
):
    assert_good_communities(
        find_communities(spark.createDataFrame(edges, WEIGHTED_EDGES_SCHEMA)), edges
    )


def test_shortest_paths_handle_long_paths_and_break_ties_by_hop_count(spark):
    rng = random.Random(2)
    edges = [(node, node + 1, 1) for node in range(14)] + [(0, 2, 2), (90, 0, 1)]
    edges += [
        (rng.randrange(30), rng.randrange(30), rng.randrange(12, 16)) for _ in range(60)
    ]
    expected, queue = {}, [(0, 0, 0)]
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in expected:
            expected[node] = (node, cost, hops)
            for src, dst, edge_cost in edges:
                if src == node:
                    heapq.heappush(queue, (cost + edge_cost, hops + 1, dst))
    edges_df = spark.createDataFrame(edges, "src bigint, dst bigint, cost int")
    assert tuples(shortest_paths(edges_df, spark.range(1).toDF("node"))) == sorted(
        expected.values()
    )


def test_connected_components_on_long_shuffled_chains(spark):
    nodes = random.Random(4).sample(range(-500, 500), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [(900, 900)]
    result_df = connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    assert tuples(result_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )

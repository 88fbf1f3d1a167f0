"""Tests for the HNSW index, using brute-force search as reference."""

import math

import numpy as np
import pytest

from pedalflow.llm import queries
from pedalflow.llm.neighbours import build_index, nearest_neighbours
from pedalflow.llm.small_world import HnswGraph, draw_levels
from tests.llm import corpus
from tests.llm.corpus import table
from tests.rows import tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(neighbours, vectors, k):
    """Validate ranks and cosine scores, and return the mean recall@k."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    recalls = []
    for query_id, rows in neighbours.sort_values("rank").groupby("query_id"):
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.tolist() == pytest.approx(cosines[rows.vec_id], abs=1e-12)
        cosines[query_id] = -np.inf
        recalls.append(
            np.isin(np.argsort(-cosines, kind="stable")[:k], rows.vec_id).mean()
        )
    return np.mean(recalls)


def test_layers_are_nested_adjacency_arrays_and_all_nodes_are_reachable():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1_200, 12)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = HnswGraph.build(
        vectors, draw_levels(np.sort(1 - rng.random(1_200)), 8), 8, beam=40
    )
    assert len(graph.layers) > 2 and graph.layers[0].shape == (1_200, 16)
    for layer in graph.layers:
        assert (
            layer.max() < len(layer)
            and not (layer == np.arange(len(layer))[:, None]).any()
        )
    assert graph.search(vectors, beam=20)[:, 0].tolist() == list(range(1_200))


def test_self_recall_in_cluster_around_hub_vector():
    rng = np.random.default_rng(3)
    vectors = (1 + rng.normal(0, 0.1, (600, 48))).astype(np.float32)
    vectors[0] = 1
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = HnswGraph.build(
        vectors, draw_levels(np.sort(1 - rng.random(600)), 24), 24, beam=96
    )
    assert (graph.search(vectors, beam=80)[:, 0] == np.arange(600)).mean() > 0.95


def test_recall_across_shards_with_duplicate_vectors_and_tight_clusters(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4_500, 32)) * rng.uniform(0.1, 9, (4_500, 1))
    vectors[::3] = vectors[0]
    vectors[1:1_500:3] = vectors[rng.choice([2, 5, 8], 500)] + rng.normal(
        0, 0.02, (500, 32)
    )
    df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(df, shard_rows=1_500)
    assert index.shards == 3 and index.table.count() == len(vectors)
    actual = nearest_neighbours(
        index, df.where("vec_id % 25 = 0"), 5, block_rows=100
    ).toPandas()
    assert (
        actual.query_id.nunique() == 180
        and validate_and_compute_recall(actual, vectors, 5) >= 0.98
    )
    assert sorted(actual[actual.query_id == 0].vec_id) == [3, 6, 9, 12, 15]


def test_handles_invalid_duplicate_extreme_and_tied_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [4e300, 0.0]),
        (2, [1e-300, 0.0]),
        (4, [-3.0, 4.0]),
        (5, [1.0]),
    ]
    rows += [rows[0], rows[3], (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    df = corpus.with_clashing_columns(table(spark, rows, VECTORS_SCHEMA))
    actual = tuples(nearest_neighbours(build_index(df, shard_rows=4), df, k=5))
    assert actual[:3] == [(1, 1, 2, 1.0), (1, 2, 3, 1.0), (1, 3, 4, -0.6)]
    assert [query_id for query_id, *_ in actual] == sorted([1, 2, 3, 4] * 3)


def test_empty_and_single_row_inputs_return_no_neighbours(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert nearest_neighbours(build_index(empty_df), single_row_df, 5).count() == 0
    index = build_index(single_row_df)
    assert nearest_neighbours(index, empty_df, 5).count() == 0
    assert nearest_neighbours(index, single_row_df, 5).count() == 0


def test_recall_on_sample_data(spark, sample_dir):
    embeddings = corpus.read_sample_table(sample_dir, "embeddings").sort_values(
        "vec_id"
    )
    actual = queries.nearest_vectors(spark, sample_dir).toPandas()
    assert set(actual.query_id) == {
        vec_id for vec_id in embeddings.vec_id if vec_id % 50 == 0
    }
    assert (
        validate_and_compute_recall(
            actual, np.stack(embeddings.embedding).astype(float), 5
        )
        >= 0.95
    )

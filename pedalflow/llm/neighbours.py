"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Vectors are hash-partitioned by id, so shards stay balanced even with clustered or duplicate
vectors. Every block of queries searches every shard, and the per-shard results are merged.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.batches import list_array, lists_to_matrix
from pedalflow.llm.small_world import HnswGraph, draw_levels
from pedalflow.llm.words import mix64
from pedalflow.storage.workspace import materialize

_INDEX_SCHEMA = """dimensions int, shard long, id long, vector array<double>,
            node int, neighbours array<int>"""
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded HNSW index: a table with one row per vector and the metadata needed to read it.

    Identical vectors in a shard share one ``node``. The first such row stores its ``neighbours``:
    the adjacency slots of all its layers, bottom layer first, flattened into one array.
    """

    table: DataFrame
    shards: int
    degree: int


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 16_384,
    degree: int = 24,
    beam_width: int = 96,
) -> VectorIndex:
    """Index all valid rows in shards of about ``shard_rows``. Each shard must fit in task memory.

    Rows are skipped if their integer id is null, or their vector is null, empty, all zeros or has a
    null or non-finite component. Duplicate rows count once. Other columns are ignored.
    """
    num_shards = max(1, ceil(vectors.count() / shard_rows))

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("id", "ascending"), ("stamp", "ascending")]
        ).drop_columns("stamp")
        matrix = _to_scaled_matrix(shard)
        _, first_rows, inverse = np.unique(
            matrix, axis=0, return_index=True, return_inverse=True
        )
        id_hashes = mix64(~shard["id"].to_numpy()[first_rows].view(np.uint64))
        order = np.lexsort((first_rows, id_hashes))
        levels = draw_levels((id_hashes[order] + 1.0) / 2.0**64, degree)
        graph = HnswGraph.build(
            _normalize_rows(matrix[first_rows[order]]), levels, degree, beam_width
        )

        slots = np.full((len(shard), (len(graph.layers) + 1) * degree), -1, np.int32)
        for layer, neighbours in enumerate(graph.layers):
            slots[first_rows[order][: len(neighbours)], _layer_slots(layer, degree)] = (
                neighbours
            )
        sizes = np.zeros(len(shard), np.int64)
        sizes[first_rows[order]] = (levels + 2) * degree
        adjacency = list_array(slots[np.arange(slots.shape[1]) < sizes[:, None]], sizes)
        nodes = np.argsort(order).astype(np.int32)[inverse]
        return shard.append_column("node", pa.array(nodes)).append_column(
            "neighbours", adjacency
        )

    sharded = _filter_valid_vectors(vectors, key, vector).withColumns(
        {
            "dimensions": F.size("vector"),
            "shard": F.pmod(F.xxhash64("id"), F.lit(num_shards)),
            "stamp": F.xxhash64("vector"),
        }
    )
    table = sharded.groupBy("dimensions", "shard").applyInArrow(
        build_shard, _INDEX_SCHEMA
    )
    return VectorIndex(materialize(table), num_shards, degree)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    beam_width: int = 160,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return ``query_id, rank, key, score`` for each query's ``k`` approximate nearest neighbours.

    ``score`` is the exact double-precision cosine similarity of the original vectors, and ties go
    to the smaller id. The query's own id and vectors of a different dimension are excluded. A query
    returns fewer than ``k`` rows only if there are fewer candidates. Queries are validated as in
    :func:`build_index`. An id with several vectors uses the lexicographically largest as its query
    and the highest-scoring one as a match.
    """
    num_blocks = max(1, ceil(queries.count() / block_rows))
    degree = index.degree

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return _MATCHES_SCHEMA.empty_table()
        sorted_shard = shard.sort_by([("node", "ascending"), ("id", "ascending")])
        return _search_shard(sorted_shard, query_block, degree, k, beam_width)

    def explode_range(count: int):
        return F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))
        )

    valid_queries = (
        _filter_valid_vectors(queries, key, vector)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    valid_queries = valid_queries.withColumns(
        {
            "dimensions": F.size("vector"),
            "block": F.pmod(F.xxhash64("id"), F.lit(num_blocks)),
        }
    )
    group_keys = "dimensions", "shard", "block"
    matches = (
        index.table.withColumn("block", explode_range(num_blocks))
        .groupBy(*group_keys)
        .cogroup(
            valid_queries.withColumn("shard", explode_range(index.shards)).groupBy(
                *group_keys
            )
        )
        .applyInArrow(search_shard, "query_id long, id long, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        f"rank <= {k}"
    )
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def _filter_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    typed = vectors.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return typed.filter(is_valid)


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Stack the vectors, scaling each losslessly by a power of two so squares cannot overflow."""
    matrix = lists_to_matrix(table["vector"], table["dimensions"][0].as_py())
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return (matrix / _norms(matrix)[:, None]).astype(np.float32)


def _layer_slots(layer: int, degree: int) -> slice:
    return slice((layer + 1) * degree if layer else 0, (layer + 2) * degree)


def _read_layers(neighbours: pa.ChunkedArray, degree: int) -> list[np.ndarray]:
    """Rebuild a shard's per-layer adjacency arrays. The rows must be sorted by node."""
    flat = pc.list_flatten(neighbours).to_numpy()
    sizes = pc.list_value_length(neighbours).to_numpy()
    offsets = np.cumsum(sizes) - sizes
    slots = np.arange(sizes.max())
    layer_slices = (
        _layer_slots(layer, degree) for layer in range(sizes.max() // degree - 1)
    )
    return [
        flat[offsets[sizes >= layer.stop, None] + slots[layer]]
        for layer in layer_slices
    ]


def _search_shard(
    shard: pa.Table, queries: pa.Table, degree: int, k: int, beam_width: int
) -> pa.Table:
    """Search a shard's HNSW graph, then rerank the candidates by exact cosine similarity."""
    nodes, ids = np.unique(np.array([shard["node"], shard["id"]], np.int64), axis=1)
    _, first_rows = np.unique(shard["node"].to_numpy(), return_index=True)
    _, offsets, id_counts = np.unique(nodes, return_index=True, return_counts=True)
    matrix = _to_scaled_matrix(shard)[first_rows]
    query_matrix = _to_scaled_matrix(queries)
    norms = _norms(matrix)
    graph = HnswGraph(
        _normalize_rows(matrix), _read_layers(shard["neighbours"], degree)
    )
    beams = graph.search(_normalize_rows(query_matrix), max(beam_width, k + 1))

    matches = []
    for query_id, query, norm, hits in zip(
        queries["id"].to_numpy(), query_matrix, _norms(query_matrix), beams
    ):
        hits = hits[hits >= 0]
        scores = (matrix[hits] * query).sum(axis=1) / (norms[hits] * norm)
        # Identical vectors tie, so only their k lowest ids can rank. Take one extra for a self-match.
        hit_idx, duplicate_idx = np.nonzero(np.arange(k + 1) < id_counts[hits, None])
        candidates = ids[offsets[hits[hit_idx]] + duplicate_idx]
        scores = scores[hit_idx]
        top_k = {}
        for i in np.lexsort((candidates, -scores)):
            if len(top_k) == k:
                break
            if candidates[i] != query_id:
                top_k.setdefault(candidates[i], scores[i])
        matches += [
            dict(zip(_MATCHES_SCHEMA.names, (query_id, *match)))
            for match in top_k.items()
        ]
    return pa.Table.from_pylist(matches, _MATCHES_SCHEMA)

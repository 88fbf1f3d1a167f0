"""A per-shard hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018).

Vectors have unit length, so their dot product equals their cosine similarity. Each layer is one
adjacency array with a fixed number of neighbour slots per node, padded with -1. Queries are
searched in batches so that NumPy can vectorize the inner loops.
"""

from dataclasses import dataclass

import numpy as np

_SEARCH_BATCH_SIZE = 256
_EXPANDED_PER_STEP = 4
_GATHERED_BYTES = 1 << 18


def draw_levels(uniform_samples: np.ndarray, degree: int) -> np.ndarray:
    """Map samples in (0, 1] to each node's top layer. Layers shrink by a factor of ``degree``."""
    return np.floor(-np.log(uniform_samples) / np.log(degree)).astype(np.int64)


def _pack_beam_entries(nodes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Pack open (unexpanded) beam entries into integers that sort nearest first.

    From high to low bits, an entry stores the distance, the node ID plus 1, and the open flag.
    """
    distances = np.maximum(1 - cosines, 0).view(np.int32).astype(np.int64)
    return (distances << 32) | ((nodes + 1) << 1) | 1


_EMPTY_ENTRY = (
    _pack_beam_entries(np.array([-1]), np.array([-np.inf], np.float32))[0] & ~1
)


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return (entries.astype(np.int32) >> 1) - 1


def _unpack_cosines(entries: np.ndarray) -> np.ndarray:
    return 1 - (entries >> 32).astype(np.int32).view(np.float32)


def _close_nearest(beams: np.ndarray) -> np.ndarray:
    """Close each beam's nearest open entries in place and return their nodes, padded with -1."""
    is_open = (beams & 1).astype(bool)
    closed_nodes = np.empty((len(beams), _EXPANDED_PER_STEP), np.int32)
    for i in range(_EXPANDED_PER_STEP):
        first_open = np.arange(len(beams)), is_open.argmax(axis=1)
        closed_nodes[:, i] = np.where(
            is_open[first_open], _unpack_nodes(beams[first_open]), -1
        )
        is_open[first_open] = False
        beams[first_open] &= ~1
    return closed_nodes


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index with nodes numbered by descending level, so that layer ``l`` contains the
    first ``len(layers[l])`` nodes and node 0 is the entry point."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, levels: np.ndarray, degree: int, beam: int):
        """Build the graph in batches from vectors sorted by descending level.

        A node's candidate neighbours are its graph search results and the other nodes in its batch.
        Each node has ``degree`` slots in each upper layer, and twice as many in the base layer.
        """
        sizes = [np.count_nonzero(levels >= layer) for layer in range(levels[0] + 1)]
        widths = [2 * degree] + [degree] * levels[0]
        graph = cls(
            vectors, [np.full(shape, -1, np.int32) for shape in zip(sizes, widths)]
        )
        start = 1
        while start < len(vectors):
            batch = np.arange(
                start, min(start + min(start, _SEARCH_BATCH_SIZE), len(vectors))
            )
            batch = batch[levels[batch] == levels[start]]
            graph._insert(batch, levels[start], degree, beam)
            start += len(batch)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest nodes found for each query, nearest first, padded with -1."""
        results = []
        for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[start : start + _SEARCH_BATCH_SIZE]
            results.append(
                self._search_layer(batch, self._descend(batch, 0), 0, beam)[0]
            )
        return np.concatenate(results)

    def _descend(self, queries: np.ndarray, target_layer: int) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in range(len(self.layers) - 1, target_layer, -1):
            entry_points = self._search_layer(
                queries, entry_points, layer, _EXPANDED_PER_STEP
            )[0]
        return entry_points

    def _search_layer(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam: int
    ):
        """Run a best-first search, expanding each beam's nearest open nodes until none remain."""
        neighbours = self.layers[layer]
        beams = np.full((len(queries), beam), _EMPTY_ENTRY)
        # Each query has one flag per node, preceded by one for the -1 padding value.
        stride = len(neighbours) + 1
        unvisited = np.ones(len(queries) * stride, bool)
        unvisited[::stride] = False
        active = np.arange(len(queries))
        frontier = entry_points
        while len(active):
            frontier = np.sort(frontier.reshape(len(active), -1), axis=1)
            flag_indices = (frontier + (active * stride + 1)[:, None]).reshape(-1)
            is_new = unvisited.take(flag_indices)
            is_new[1:] &= flag_indices[1:] != flag_indices[:-1]
            indices = np.flatnonzero(is_new)
            unvisited[flag_indices.take(indices)] = False

            nodes = frontier.take(indices)
            query_ids = active.take(indices // frontier.shape[1])
            entries = np.full(frontier.size, _EMPTY_ENTRY)
            entries[indices] = _pack_beam_entries(
                nodes, self._cosines(queries, query_ids, nodes)
            )
            candidates = np.hstack([beams[active], entries.reshape(frontier.shape)])
            top_entries = np.sort(candidates, axis=1)[:, :beam]
            expanded = _close_nearest(top_entries)
            beams[active] = top_entries

            active = active[expanded[:, 0] >= 0]
            expanded = expanded[expanded[:, 0] >= 0]
            frontier = neighbours.take(expanded, axis=0)
            frontier[expanded < 0] = -1
        return _unpack_nodes(beams), _unpack_cosines(beams)

    def _cosines(
        self, queries: np.ndarray, query_ids: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute each query-node pair's cosine similarity, in chunks that fit the CPU cache."""
        cosines = np.empty(len(nodes), np.float32)
        chunk_size = max(1, _GATHERED_BYTES // self.vectors[0].nbytes)
        for start in range(0, len(nodes), chunk_size):
            chunk = slice(start, start + chunk_size)
            pairs = queries.take(query_ids[chunk], axis=0), self.vectors.take(
                nodes[chunk], axis=0
            )
            cosines[chunk] = np.einsum("ij,ij->i", *pairs)
        return cosines

    def _insert(self, batch: np.ndarray, level: int, degree: int, beam: int) -> None:
        batch_vectors = self.vectors[batch]
        batch_scores = batch_vectors @ batch_vectors.T
        np.fill_diagonal(batch_scores, -np.inf)
        entry_points = self._descend(batch_vectors, level)
        for layer in range(level, -1, -1):
            entry_points, scores = self._search_layer(
                batch_vectors, entry_points, layer, beam
            )
            candidates = np.hstack(
                [entry_points, np.broadcast_to(batch, batch_scores.shape)]
            )
            selected = self._diverse(
                candidates, np.hstack([scores, batch_scores]), beam, degree
            )
            self.layers[layer][batch, : selected.shape[1]] = selected
            sources = np.repeat(batch, selected.shape[1])
            self._link_back(self.layers[layer], sources, selected.reshape(-1))

    def _diverse(
        self,
        candidates: np.ndarray,
        scores: np.ndarray,
        max_candidates: int,
        degree: int,
    ):
        """Select neighbours nearest first, pruning candidates closer to an already selected one.

        Pruned candidates then backfill up to half of the slots. Otherwise, every node in a tight
        cluster would link only to its centre, which has too few slots for the reverse edges.
        """
        rows = np.arange(len(candidates))[:, None]
        top_indices = (
            rows,
            np.argsort(-scores, axis=1, kind="stable")[:, :max_candidates],
        )
        candidates = candidates[top_indices]
        scores = scores[top_indices]
        vectors = self.vectors.take(candidates, axis=0)
        unused = scores > -np.inf
        diverse = unused.copy()
        selected = np.full((len(candidates), degree), -1, np.int32)
        for slot in range(degree):
            eligible = np.where(
                diverse.any(axis=1)[:, None], diverse, unused & (2 * slot < degree)
            )
            best = rows[:, 0], eligible.argmax(axis=1)
            selected[:, slot] = np.where(eligible[best], candidates[best], -1)
            unused[best] = False
            diverse &= unused & ((vectors @ vectors[best][..., None])[..., 0] <= scores)
        return selected

    def _link_back(
        self, neighbours: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges, reselecting the neighbours of any node that runs out of slots."""
        missing = (targets >= 0) & ~(neighbours[targets] == sources[:, None]).any(
            axis=1
        )
        order = np.argsort(targets[missing], kind="stable")
        sources = sources[missing][order]
        targets = targets[missing][order]
        nodes, starts, counts = np.unique(
            targets, return_index=True, return_counts=True
        )
        width = neighbours.shape[1]
        degrees = np.count_nonzero(neighbours[nodes] >= 0, axis=1)
        merged = np.full((len(nodes), width + counts.max(initial=0)), -1, np.int32)
        merged[:, :width] = neighbours[nodes]
        row = np.repeat(np.arange(len(nodes)), counts)
        merged[row, np.arange(len(targets)) - starts[row] + degrees[row]] = sources
        neighbours[nodes] = merged[:, :width]

        overflow_rows = np.flatnonzero(degrees + counts > width)
        for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
            batch = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
            scores = (
                self.vectors[merged[batch]] @ self.vectors[nodes[batch]][..., None]
            )[..., 0]
            scores[merged[batch] < 0] = -np.inf
            neighbours[nodes[batch]] = self._diverse(
                merged[batch], scores, merged.shape[1], width
            )

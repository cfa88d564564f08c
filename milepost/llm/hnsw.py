"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors (Malkov and Yashunin, 2018).

The vectors arrive in random order, so each layer simply holds the first sixteenth of the layer below.
Searches and inserts are both vectorised over batches. In all node arrays, -1 marks an empty slot.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from milepost.llm.arrays import label_connected_components, concat_ranges

_MAX_LINKS = 16
NEIGHBOUR_CAPACITY = 2 * _MAX_LINKS
_BUILD_BEAM_WIDTH = 48
_DESCENT_BEAM_WIDTH = 4
_EXPANSION_BATCH_SIZE = 4
# Approximate number of vector elements in a batch of queries.
_ELEMENTS_PER_BATCH = 1 << 13


def layer_sizes(n_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, from the bottom up."""
    sizes = [n_nodes]
    while sizes[-1] > _MAX_LINKS:
        sizes.append(sizes[-1] // _MAX_LINKS)
    return sizes


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW index in which ``layers[i]`` holds each node's adjacency list for layer ``i``.

    A cluster of near-duplicates can exceed any beam width. ``clump`` therefore labels the connected
    components of near-duplicate pairs, so a search that reaches one member can recover them all.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]
    clump: np.ndarray

    @classmethod
    def build(cls, unit_vectors: np.ndarray, near: float) -> Self:
        """Index the vectors, treating pairs with a cosine similarity of at least ``near`` as near-duplicates."""
        sizes = layer_sizes(len(unit_vectors))
        layers = [np.full((size, NEIGHBOUR_CAPACITY), -1, np.int32) for size in sizes]
        graph, start = (
            cls(unit_vectors.astype(np.float32), layers, np.arange(len(unit_vectors))),
            1,
        )
        while start < len(unit_vectors):
            stop = min(
                2 * start,
                start + graph._batch_size,
                *(size for size in sizes if size > start),
            )
            graph._insert(np.arange(start, stop), near)
            start = stop
        return graph

    @property
    def _batch_size(self) -> int:
        return min(max(_ELEMENTS_PER_BATCH // self.vectors.shape[1], _MAX_LINKS), 256)

    def batches(self, n_queries: int) -> Iterator[slice]:
        """Return slices that split ``n_queries`` queries into search batches."""
        return (
            slice(start, start + self._batch_size)
            for start in range(0, n_queries, self._batch_size)
        )

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam_width`` approximate nearest neighbours and their cosine similarities."""
        queries, nodes = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int32
        )
        for layer in self.layers[:0:-1]:
            nodes, _ = self._search_layer(queries, nodes, layer, _DESCENT_BEAM_WIDTH)
        return self._search_layer(queries, nodes, self.layers[0], beam_width)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = self.vectors.take(nodes, axis=0) @ queries[:, :, None]
        return np.where(nodes < 0, -np.inf, products[:, :, 0])

    def _search_layer(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        layer: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.full(
            (
                len(queries),
                max(beam_width, entry_points.shape[1], _EXPANSION_BATCH_SIZE),
            ),
            -1,
            np.int32,
        )
        nodes[:, : entry_points.shape[1]] = entry_points
        cosines = self._cosines(queries, nodes)
        in_frontier = nodes >= 0
        is_visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(is_visited, nodes, True, axis=1)
        while len(active := np.flatnonzero(in_frontier.any(axis=1))):
            discovered = []
            for col in _greatest(
                np.where(in_frontier[active], cosines[active], -np.inf),
                _EXPANSION_BATCH_SIZE,
            ).T:
                neighbours = np.where(
                    in_frontier[active, col, None], layer[nodes[active, col]], -1
                )
                discovered.append(
                    np.where(is_visited[active[:, None], neighbours], -1, neighbours)
                )
                in_frontier[active, col], is_visited[active[:, None], neighbours] = (
                    False,
                    True,
                )
            discovered = np.hstack(discovered)
            merged_cosines = np.hstack(
                [cosines[active], self._cosines(queries[active], discovered)]
            )
            top_k = np.arange(len(active))[:, None], _greatest(
                merged_cosines, nodes.shape[1]
            )
            cosines[active] = merged_cosines[top_k]
            nodes[active] = np.hstack([nodes[active], discovered])[top_k]
            in_frontier[active] = np.hstack([in_frontier[active], discovered >= 0])[
                top_k
            ]
        return nodes, cosines

    def _insert(self, new_nodes: np.ndarray, near: float) -> None:
        queries = self.vectors[new_nodes]
        entry_points = np.zeros((len(new_nodes), 1), np.int32)
        # The batch is not in the graph yet, so compare each node directly with the earlier nodes in the batch.
        peers = new_nodes[
            _greatest(
                np.where(new_nodes < new_nodes[:, None], queries @ queries.T, -np.inf),
                _MAX_LINKS,
            )
        ]
        peers[peers >= new_nodes[:, None]] = -1
        for layer in reversed(self.layers):
            in_layer = new_nodes[0] < len(layer)
            entry_points, _ = self._search_layer(
                queries,
                entry_points,
                layer,
                _BUILD_BEAM_WIDTH if in_layer else _DESCENT_BEAM_WIDTH,
            )
            if in_layer:
                layer[new_nodes, :_MAX_LINKS] = self._diverse(
                    new_nodes, np.hstack([entry_points, peers]), _MAX_LINKS
                )
                self._link_back(layer, new_nodes)

        candidates = np.hstack([entry_points, peers])
        row, col = np.nonzero(self._cosines(queries, candidates) >= near)
        self.clump[:] = label_connected_components(
            new_nodes[row], self.clump[candidates[row, col]], len(self.clump)
        )[self.clump]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, n_links: int
    ) -> np.ndarray:
        """Select candidates, nearest first, that are closer to their node than to any already selected neighbour."""
        cosines = self._cosines(self.vectors[nodes], candidates)
        nearest_first = np.arange(len(nodes))[:, None], np.argsort(-cosines, axis=1)
        candidates = candidates[nearest_first]
        cosines = cosines[nearest_first]
        candidate_vectors = self.vectors.take(candidates, axis=0)
        is_diverse = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            <= cosines[:, None, :]
        )
        is_selected = candidates >= 0
        for col in range(candidates.shape[1] - 1):
            is_selected[:, col + 1 :] &= (
                is_diverse[:, col, col + 1 :] | ~is_selected[:, col, None]
            )
        return _compact_neighbours(np.where(is_selected, candidates, -1))[:, :n_links]

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes, pruning any adjacency list that overflows to below capacity."""
        row, col = np.nonzero(layer[new_nodes] >= 0)
        neighbours = layer[new_nodes[row], col]
        targets, counts = np.unique(neighbours, return_counts=True)
        incoming = np.full((len(targets), _MAX_LINKS + 1), -1, np.int32)
        slot = np.minimum(concat_ranges(0, counts), _MAX_LINKS)
        incoming[np.repeat(np.arange(len(targets)), counts), slot] = new_nodes[
            row[np.argsort(neighbours, kind="stable")]
        ]
        merged = _compact_neighbours(np.hstack([layer[targets], incoming]))
        overflows = merged[:, NEIGHBOUR_CAPACITY] >= 0
        pruned_size = NEIGHBOUR_CAPACITY - _MAX_LINKS // 4
        merged[overflows, :pruned_size] = self._diverse(
            targets[overflows], merged[overflows], pruned_size
        )
        merged[overflows, pruned_size:] = -1
        layer[targets] = merged[:, :NEIGHBOUR_CAPACITY]


def _greatest(values: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices of the ``n`` largest values in each row."""
    return np.argpartition(-values, min(n, values.shape[1]) - 1, axis=1)[:, :n]


def _compact_neighbours(nodes: np.ndarray) -> np.ndarray:
    return np.take_along_axis(
        nodes, np.argsort(nodes < 0, axis=1, kind="stable"), axis=1
    )

"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Nodes arrive in random order, so each layer can simply be the first `1 / DEGREE` of the layer below,
with node 0 as the entry point. Searches and insertions are vectorised over batches of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradetrail.llm.arrays import (
    unflatten_values,
    flatten_values,
    lengths_to_offsets,
    owners,
    run_offsets,
)

# Maximum number of edges created for a new node. The bottom layer holds twice as many per node.
DEGREE = 16
BUILD_BEAM = 64

NO_NODE = -1

# Number of vectors per search or insert batch.
_BATCH_SIZE = 256
_SENTINEL_SIMILARITY = np.float32(-2)


class HnswGraph:
    """Unit `vectors` with one adjacency array per layer, bottom first, padded with `NO_NODE`."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> HnswGraph:
        layers = [np.full((len(vectors), 2 * DEGREE), NO_NODE, np.int32)]
        while len(layers[-1]) >= 2 * DEGREE:
            layers.append(
                np.full((len(layers[-1]) // DEGREE, DEGREE), NO_NODE, np.int32)
            )
        graph, n_inserted = cls(vectors, layers), 1
        while n_inserted < len(vectors):
            new_nodes = np.arange(
                n_inserted, min(n_inserted + min(n_inserted, _BATCH_SIZE), len(vectors))
            )
            graph._insert(new_nodes)
            n_inserted += len(new_nodes)
        return graph

    @classmethod
    def from_lists(cls, vectors: np.ndarray, neighbours: pa.ChunkedArray) -> HnswGraph:
        layer_counts = pc.list_value_length(neighbours).to_numpy()
        layers = []
        for level in range(layer_counts[0]):
            adjacency = pc.list_element(
                neighbours[: np.count_nonzero(layer_counts > level)], level
            )
            layers.append(flatten_values(adjacency)[0].reshape(len(adjacency), -1))
        return cls(vectors, layers)

    def to_lists(self) -> pa.Array:
        """Return each node's adjacency lists, one for every layer that contains the node."""
        adjacency = [
            unflatten_values(a.ravel(), np.arange(len(a) + 1) * a.shape[1])
            for a in self.layers
        ]
        nodes = np.concatenate([np.arange(len(layer)) for layer in self.layers])
        by_node = pa.concat_arrays(adjacency).take(np.argsort(nodes, stable=True))
        return unflatten_values(by_node, lengths_to_offsets(np.bincount(nodes)))

    def within(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> Iterator[tuple]:
        """Yield (query indices, node ids) per batch for hits with similarity >= `min_cosine`."""
        for batch_start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[batch_start : batch_start + _BATCH_SIZE].astype(np.float32)
            nodes = np.zeros((len(batch), 1), np.int64)
            for layer in reversed(self.layers):
                beam_width = beam if layer is self.layers[0] else 1
                nodes, similarity = self._search(layer, batch, nodes[:, :1], beam_width)
            query_idx, beam_idx = np.nonzero(similarity >= min_cosine)
            yield batch_start + query_idx, nodes[query_idx, beam_idx]

    def _similarity(
        self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        dot_products = (
            self.vectors.take(np.where(mask, nodes, 0), axis=0) @ queries[:, :, None]
        )
        return np.where(mask, dot_products[:, :, 0], _SENTINEL_SIMILARITY)

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `beam_width` nodes and their similarities, most similar first.

        Uses best-first search. Each beam entry packs a distance, a node id and a low bit that stays
        set until the node is expanded into one integer, so sorting keeps the three fields aligned.
        """

        def visit_nodes(active_rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            unvisited = ~visited[active_rows[:, None], nodes]
            visited[active_rows[:, None], nodes] = True
            distance = 2 - self._similarity(queries[active_rows], nodes, unvisited)
            encoded_ids = np.where(unvisited, nodes + 1, 0).astype(np.int64)
            return (
                distance.view(np.int32).astype(np.int64) << 32
                | encoded_ids << 1
                | unvisited
            )

        visited, active_rows = np.zeros(
            (len(queries), len(layer) + 1), bool
        ), np.arange(len(queries))
        visited[:, NO_NODE] = True
        beams = visit_nodes(
            active_rows,
            np.pad(
                entry_points, [(0, 0), (0, beam_width - 1)], constant_values=NO_NODE
            ),
        )
        while len(active_rows):
            best_idx = (beams[active_rows] & 1).argmax(axis=1)
            beams[active_rows, best_idx] -= 1
            candidates = visit_nodes(
                active_rows, layer[_decode_node_ids(beams[active_rows, best_idx])]
            )
            beams[active_rows] = np.sort(np.hstack([beams[active_rows], candidates]))[
                :, :beam_width
            ]
            active_rows = active_rows[(beams[active_rows] & 1).any(axis=1)]
        return _decode_node_ids(beams), 2 - (beams >> 32).astype(np.int32).view(
            np.float32
        )

    def _insert(self, new_nodes: np.ndarray) -> None:
        """Insert a batch of nodes, comparing them pairwise as graph search can't reach them yet."""
        queries = self.vectors[new_nodes]
        nearest = np.zeros((len(new_nodes), 1), np.int64)
        pairwise_similarity = queries @ queries.T
        np.fill_diagonal(pairwise_similarity, _SENTINEL_SIMILARITY)
        for layer in reversed(self.layers):
            count = np.count_nonzero(new_nodes < len(layer))
            beam_width = BUILD_BEAM if count else 1
            nearest, similarity = self._search(
                layer, queries, nearest[:, :1], beam_width
            )
            if count:
                candidates = np.hstack(
                    [nearest[:count], np.tile(new_nodes[:count], (count, 1))]
                )
                similarity = np.hstack(
                    [similarity[:count], pairwise_similarity[:count, :count]]
                )
                layer[new_nodes[:count], :DEGREE] = self._diverse(
                    candidates, similarity, DEGREE
                )
                self._link_back(layer, new_nodes[:count])

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes and prune adjacency lists that overflow."""
        source, slot = np.nonzero(layer[new_nodes] != NO_NODE)
        source, target = new_nodes[source], layer[new_nodes[source], slot]
        missing_edges = np.flatnonzero((layer[target] != source[:, None]).all(axis=1))
        missing_edges = missing_edges[np.argsort(target[missing_edges], stable=True)]
        source = source[missing_edges]
        target = target[missing_edges]
        offsets = run_offsets(target)
        edge_rank = np.arange(len(target)) - offsets[owners(offsets)]
        for batch_start in range(0, edge_rank.max(initial=-1) + 1, DEGREE // 2):
            in_batch = (edge_rank >= batch_start) & (
                edge_rank < batch_start + DEGREE // 2
            )
            targets, row = np.unique(target[in_batch], return_inverse=True)
            adjacency = np.pad(
                layer[targets], [(0, 0), (DEGREE // 2, 0)], constant_values=NO_NODE
            )
            adjacency[row, edge_rank[in_batch] - batch_start] = source[in_batch]
            adjacency = -np.sort(-adjacency)
            max_degree = layer.shape[1]
            layer[targets] = adjacency[:, :max_degree]
            targets = targets[adjacency[:, max_degree] != NO_NODE]
            adjacency = adjacency[adjacency[:, max_degree] != NO_NODE]
            similarity = self._similarity(
                self.vectors[targets], adjacency, adjacency != NO_NODE
            )
            layer[targets] = self._diverse(adjacency, similarity, max_degree)

    def _diverse(
        self, candidates: np.ndarray, similarity: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select each row's nearest candidates, skipping any that are closer to a selected one.

        This keeps edge directions diverse and stops near-duplicates from filling the adjacency list.
        """
        nearest_idx = np.argsort(-similarity, stable=True)[:, :BUILD_BEAM]
        candidates = np.take_along_axis(candidates, nearest_idx, 1)
        similarity = np.take_along_axis(similarity, nearest_idx, 1)
        vectors = self.vectors.take(candidates, axis=0)
        selected = similarity > _SENTINEL_SIMILARITY
        dominates = np.triu(
            vectors @ vectors.swapaxes(1, 2) > similarity[:, None, :], 1
        )
        for rank in range(candidates.shape[1]):
            selected &= ~(selected[:, rank, None] & dominates[:, rank])
        selected_idx = np.argsort(~selected, stable=True)[:, :max_degree]
        return np.take_along_axis(
            np.where(selected, candidates, NO_NODE), selected_idx, 1
        )


def _decode_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return ((beam_entries & 0xFFFF_FFFF) >> 1) - 1

"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs" (2016). Vectors are inserted and searched in batches, so
that each traversal step is vectorized across hundreds of queries.
"""

import numpy as np

from martwright.llm.arrays import expand_ranges, runs

# Neighbours selected for each new node (M in the paper). Node degree is capped at twice this.
NEIGHBOURS_PER_INSERT = 16
MAX_DEGREE = 2 * NEIGHBOURS_PER_INSERT
EF_CONSTRUCTION = 32
BATCH_SIZE = 256
NO_NODE = -1


def layer_sizes(num_nodes: int) -> list[int]:
    """Return layer sizes, bottom first. Nodes are in random order, so each layer is a prefix."""
    sizes = [num_nodes]
    while sizes[-1] >= NEIGHBOURS_PER_INSERT:
        sizes.append(sizes[-1] // NEIGHBOURS_PER_INSERT)
    return sizes


class Graph:
    """An HNSW index with node 0 as its entry point.

    ``layers[level][node]`` lists a node's neighbours, padded with ``NO_NODE``.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build a graph, inserting vectors in input order, which must be independent of value."""
        sizes = layer_sizes(len(vectors))
        graph = cls(
            vectors, [np.full((size, MAX_DEGREE), NO_NODE, np.int32) for size in sizes]
        )
        boundaries = sorted({1, *sizes, *range(BATCH_SIZE, len(vectors), BATCH_SIZE)})
        for start, stop in zip(boundaries, boundaries[1:]):
            graph._insert(np.arange(start, stop))
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return up to ``beam_width`` approximate nearest neighbours for each query.

        Results are sorted nearest first and padded with ``NO_NODE``.
        """
        queries, entry_points = queries.astype(np.float32), np.zeros(
            len(queries), np.int32
        )
        for adjacency in self.layers[:0:-1]:
            entry_points = self._walk(adjacency, queries, entry_points, 1)[:, 0]
        return self._walk(self.layers[0], queries, entry_points, beam_width)

    def cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's approximate cosine similarity to its nodes (-inf for ``NO_NODE``)."""
        cosines = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, cosines)

    def _walk(
        self,
        adjacency: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Beam-search one layer, expanding each beam's best unexpanded node until none remain."""
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        nodes[:, 0] = entry_points
        scores = self.cosines(queries, nodes)
        is_open = nodes != NO_NODE
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[np.arange(len(queries)), entry_points] = True
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best = is_open[active].argmax(axis=1)
            is_open[active, best] = False
            neighbours = adjacency[nodes[active, best]]
            neighbours[visited[active[:, None], neighbours]] = NO_NODE
            visited[active[:, None], neighbours] = True
            merged_scores = np.hstack(
                [scores[active], self.cosines(queries[active], neighbours)]
            )
            top_k = np.argsort(-merged_scores, axis=1)[:, :beam_width]
            top_k += np.arange(len(active))[:, None] * merged_scores.shape[1]
            scores[active] = merged_scores.take(top_k)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_k)
            is_open[active] = np.hstack([is_open[active], neighbours != NO_NODE]).take(
                top_k
            )
        return nodes

    def _insert(self, new_nodes: np.ndarray) -> None:
        queries = self.vectors[new_nodes]
        entry_points = np.zeros(len(new_nodes), np.int32)
        # Graph search cannot reach earlier nodes of the same batch, so compare them directly.
        batch_scores = np.where(
            np.tri(len(new_nodes), k=-1, dtype=bool), queries @ queries.T, -np.inf
        )
        batch_neighbours = new_nodes[
            np.argsort(-batch_scores, axis=1)[:, :NEIGHBOURS_PER_INSERT]
        ]
        batch_neighbours[batch_neighbours >= new_nodes[:, None]] = NO_NODE
        for adjacency in reversed(self.layers):
            in_layer = new_nodes[0] < len(adjacency)
            candidates = self._walk(
                adjacency, queries, entry_points, EF_CONSTRUCTION if in_layer else 1
            )
            entry_points = candidates[:, 0]
            if in_layer:
                adjacency[new_nodes, :NEIGHBOURS_PER_INSERT] = self._diverse(
                    queries, np.hstack([candidates, batch_neighbours])
                )
                self._link_back(adjacency, new_nodes)

    def _diverse(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Select the nearest candidates using the HNSW diversity heuristic.

        Candidates closer to the query than to any already selected neighbour take priority.
        """
        scores = self.cosines(queries, candidates)
        order = np.argsort(-scores, axis=1)
        candidates, scores = (
            np.take_along_axis(m, order, axis=1) for m in (candidates, scores)
        )
        vectors = self.vectors[candidates]
        is_dominated = vectors @ vectors.transpose(0, 2, 1) > scores[:, :, None]
        is_selected = candidates != NO_NODE
        for rank in range(1, candidates.shape[1]):
            is_selected[:, rank] &= ~(
                is_dominated[:, rank, :rank] & is_selected[:, :rank]
            ).any(axis=1)
        top_k = np.argsort(~is_selected, axis=1, kind="stable")[
            :, :NEIGHBOURS_PER_INSERT
        ]
        return np.take_along_axis(candidates, top_k, axis=1)

    def _link_back(self, adjacency: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges to the new nodes, keeping each neighbour's ``MAX_DEGREE`` nearest."""
        neighbours = adjacency[new_nodes, :NEIGHBOURS_PER_INSERT].ravel()
        affected_nodes = np.unique(neighbours[neighbours != NO_NODE])
        sources = np.concatenate([neighbours, np.repeat(affected_nodes, MAX_DEGREE)])
        targets = np.concatenate(
            [
                np.repeat(new_nodes, NEIGHBOURS_PER_INSERT),
                adjacency[affected_nodes].ravel(),
            ]
        )
        is_valid = (sources != NO_NODE) & (targets != NO_NODE)
        sources = sources[is_valid]
        targets = targets[is_valid]
        cosines = np.einsum("ij,ij->i", self.vectors[sources], self.vectors[targets])
        order = np.argsort(4.0 * sources - cosines)
        starts, sizes = runs(sources[order])
        source_indices, edge_indices = expand_ranges(starts, sizes.clip(max=MAX_DEGREE))
        adjacency[
            affected_nodes[source_indices], edge_indices - starts[source_indices]
        ] = targets[order[edge_indices]]

"""A hierarchical navigable small-world (HNSW) index over the vectors of one shard.

Follows Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs", 2018. Searches and insertions are batched, so that each
step takes only a few vectorized array operations.
"""

from dataclasses import dataclass

import numpy as np

from cardmart.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges, runs

NO_NODE = -1
SEARCH_BATCH_SIZE = 256
# Limit how much one insert batch grows a layer, since nodes in a batch cannot link to each other.
INSERT_BATCH_FRACTION = 0.2


@dataclass(frozen=True)
class Graph:
    """An HNSW graph, top layer first. A layer of size n holds adjacency lists of the first n nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Index distinct vectors. They must be in random order, since position determines level."""
        graph = cls(vectors, [])
        for size, max_degree in _layer_shapes(len(vectors), degree):
            layer = np.full((size, max_degree), NO_NODE, np.int32)
            n_inserted = 1
            while n_inserted < size:
                batch_size = min(
                    1 + int(n_inserted * INSERT_BATCH_FRACTION),
                    SEARCH_BATCH_SIZE,
                    size - n_inserted,
                )
                graph._insert(
                    layer, np.arange(n_inserted, n_inserted + batch_size), degree, beam
                )
                n_inserted += batch_size
            graph.layers.append(layer)
        return graph

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> "Graph":
        shapes = _layer_shapes(len(vectors), degree)
        flat_layers = np.split(
            neighbours, lengths_to_offsets(np.prod(shapes, axis=1))[1:-1]
        )
        return cls(
            vectors, [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]
        )

    def flat_neighbours(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found per query, unsorted, and their squared distances."""
        return self._walk(
            self.layers[-1], queries, self._descend(queries, self.layers[:-1]), beam
        )

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        entry_points = np.zeros(len(queries), np.int32)
        for layer in layers:
            entry_points = self._walk(layer, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _walk(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search a layer best-first: expand the beam's nearest unvisited node until none remain."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        nodes[:, 0] = entry_points
        distances = self._distances(queries, nodes)
        unvisited = nodes != NO_NODE
        active = np.arange(len(queries))
        seen = np.zeros((len(queries), len(layer) + 1), bool)
        seen[active, entry_points] = True

        while len(active):
            nearest = np.where(unvisited[active], distances[active], np.inf).argmin(
                axis=1
            )
            unvisited[active, nearest] = False
            neighbours = layer[nodes[active, nearest]]
            neighbours[seen[active[:, None], neighbours]] = NO_NODE
            seen[active[:, None], neighbours] = True

            neighbour_state = [
                self._distances(queries[active], neighbours),
                neighbours,
                neighbours != NO_NODE,
            ]
            beam_state = [distances, nodes, unvisited]
            merged_state = [
                np.hstack([current[active], new])
                for current, new in zip(beam_state, neighbour_state)
            ]
            top_k = np.argpartition(merged_state[0], beam - 1, axis=1)[:, :beam]
            top_k += np.arange(len(active))[:, None] * merged_state[0].shape[1]
            for current, merged in zip(beam_state, merged_state):
                current[active] = merged.take(top_k)
            active = active[unvisited[active].any(axis=1)]
        return nodes, distances

    def _insert(
        self, layer: np.ndarray, new_nodes: np.ndarray, degree: int, beam: int
    ) -> None:
        entry_points = self._descend(self.vectors[new_nodes], self.layers)
        entry_points[entry_points >= new_nodes[0]] = 0
        candidates, _ = self._walk(
            layer, self.vectors[new_nodes], entry_points, max(beam, degree)
        )
        layer[new_nodes, :degree] = selected = self._select(
            new_nodes, candidates, degree
        )

        source, position = np.nonzero(selected != NO_NODE)
        order = np.argsort(selected[source, position], kind="stable")
        source, target = new_nodes[source[order]], selected[source, position][order]
        starts, counts = runs(target)
        target = target[starts]
        max_degree = layer.shape[1]
        target_candidates = np.hstack(
            [layer[target], np.full((len(target), counts.max()), NO_NODE, np.int32)]
        )
        current_degrees = (target_candidates != NO_NODE).sum(axis=1)
        target_candidates[
            parent_indices(counts), concat_ranges(current_degrees, counts)
        ] = source
        layer[target] = target_candidates[:, :max_degree]

        # Prune nodes in buckets of similar candidate count, to avoid padding all to a hub's size.
        excess = np.maximum(current_degrees + counts - max_degree, 0)
        exponents = np.frexp(excess)[1]
        for exponent in np.unique(exponents[excess > 0]):
            in_bucket = exponents == exponent
            layer[target[in_bucket]] = self._select(
                target[in_bucket],
                target_candidates[in_bucket, : max_degree + 2**exponent],
                max_degree,
            )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, n_neighbours: int
    ) -> np.ndarray:
        """Select the nearest candidates using the HNSW diversity heuristic.

        Candidates closer to an already selected neighbour than to the node are ranked last.
        """
        distances = self._distances(self.vectors[nodes], candidates)
        order = np.argsort(distances, axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, axis=1)
        distances = np.take_along_axis(distances, order, axis=1)

        differences = self.vectors[candidates] - self.vectors[nodes, None]
        dominates = (
            2 * (differences @ differences.transpose(0, 2, 1)) > distances[:, :, None]
        )
        is_dominated = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            farther = slice(rank + 1, None)
            is_dominated[:, farther] |= (
                dominates[:, rank, farther] & ~is_dominated[:, rank, None]
            )
        selected = np.argsort(is_dominated, axis=1, kind="stable")[:, :n_neighbours]
        return np.take_along_axis(candidates, selected, axis=1)

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared distances from each query to its row of nodes; only ``NO_NODE`` gets inf."""
        distances = np.full(nodes.shape, np.inf)
        is_node = nodes != NO_NODE
        differences = self.vectors.take(nodes[is_node], axis=0)
        differences -= np.repeat(queries, is_node.sum(axis=1), axis=0)
        squared_norms = np.einsum("ij,ij->i", differences, differences)
        distances[is_node] = np.minimum(squared_norms, np.finfo(float).max)
        return distances


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.insert(0, (n_nodes, degree))
    return shapes

"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) in flat arrays.

Nodes are numbered by descending level, so each layer contains a prefix of the nodes and its
adjacency lists form a rectangular slice of one array. Searches are batched and vectorized in NumPy.
"""

from dataclasses import dataclass

import numpy as np

NO_NEIGHBOUR = -1
SEARCH_BATCH_SIZE = 256
EXPANSIONS_PER_STEP = 4


@dataclass(frozen=True)
class Graph:
    """Maximum inner product index with ``degree`` links per node and layer, doubled in layer 0."""

    vectors: np.ndarray
    layer_sizes: np.ndarray
    links: np.ndarray
    degree: int

    @classmethod
    def build(
        cls, vectors: np.ndarray, levels: np.ndarray, degree: int, beam: int
    ) -> "Graph":
        """Build a graph from vectors sorted by descending level, inserting in growing batches."""
        sizes = np.cumsum(np.bincount(levels)[::-1])[::-1]
        links = np.full(degree * (sizes[0] + sizes.sum()), NO_NEIGHBOUR, np.int32)
        graph = cls(vectors, sizes, links, degree)
        num_inserted = 1
        while num_inserted < len(vectors):
            level = levels[num_inserted]
            stop = min(2 * num_inserted, num_inserted + SEARCH_BATCH_SIZE, sizes[level])
            graph._insert(np.arange(num_inserted, stop), level, beam)
            num_inserted = stop
        return graph

    def layer(self, level: int) -> np.ndarray:
        """Return a layer's adjacency lists, one row per node, as a view of the flat array."""
        sizes = self.layer_sizes
        width = self.degree if level else 2 * self.degree
        start = self.degree * (sizes[0] + sizes[:level].sum()) if level else 0
        return self.links[start : start + width * sizes[level]].reshape(-1, width)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to ``beam`` nodes per query, best first, padded with ``NO_NEIGHBOUR``."""
        return self._search_layer(queries, self._descend(queries, 0), 0, beam)

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int32)
        for upper_level in range(len(self.layer_sizes) - 1, level, -1):
            entry_points = self._search_layer(
                queries, entry_points, upper_level, EXPANSIONS_PER_STEP
            )
        return entry_points

    def _insert(self, nodes: np.ndarray, top_level: int, beam: int) -> None:
        queries = self.vectors[nodes]
        batch_scores = queries @ queries.T
        np.fill_diagonal(batch_scores, -np.inf)
        # Nodes in the same batch are not reachable in the graph yet, so compare them directly.
        batch_neighbours = nodes[
            np.argsort(-batch_scores, axis=1)[:, : min(self.degree, len(nodes) - 1)]
        ]
        candidates = self._descend(queries, top_level)
        for level in range(top_level, -1, -1):
            candidates = self._search_layer(queries, candidates, level, beam)
            neighbours = self._diverse(
                nodes, np.hstack([candidates, batch_neighbours]), self.degree
            )
            self.layer(level)[nodes, : neighbours.shape[1]] = neighbours
            self._link_back(self.layer(level), nodes, neighbours)

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse links to the new nodes, pruning any adjacency list that overflows."""
        row, column = np.nonzero(neighbours != NO_NEIGHBOUR)
        order = np.argsort(neighbours[row, column], kind="stable")
        targets = neighbours[row, column][order]
        sources = nodes[row[order]]
        unique_targets, starts, counts = np.unique(
            targets, return_index=True, return_counts=True
        )
        width = layer.shape[1]
        count_order = np.argsort(counts, kind="stable")
        for batch in np.array_split(
            count_order, len(unique_targets) // SEARCH_BATCH_SIZE + 1
        ):
            offsets = np.arange(counts[batch].max())
            new_links = sources.take(starts[batch, None] + offsets, mode="clip")
            new_links[offsets >= counts[batch, None]] = NO_NEIGHBOUR
            existing_links = layer[unique_targets[batch]]
            new_links[
                (new_links[:, :, None] == existing_links[:, None, :]).any(axis=2)
            ] = NO_NEIGHBOUR
            merged = -np.sort(-np.hstack([existing_links, new_links]), axis=1)
            overflows = merged[:, width] != NO_NEIGHBOUR
            merged[overflows, :width] = self._diverse(
                unique_targets[batch][overflows], merged[overflows], width
            )
            layer[unique_targets[batch]] = merged[:, :width]

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select neighbours with the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour come first. The nearest
        pruned candidates fill the remaining positions.
        """
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates, scores = (
            np.take_along_axis(values, order, 1) for values in (candidates, scores)
        )
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :]
        )
        pruned = candidates == NO_NEIGHBOUR
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, pruned.argsort(axis=1, kind="stable")[:, :max_neighbours], 1
        )

    def _search_layer(
        self, queries: np.ndarray, nodes: np.ndarray, level: int, beam: int
    ) -> np.ndarray:
        layer = self.layer(level)
        rows = np.arange(len(queries))[:, None]
        # The extra last column is indexed by the NO_NEIGHBOUR sentinel.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[rows, nodes] = visited[:, NO_NEIGHBOUR] = True
        scores = self._scores(queries, nodes)
        unexpanded = nodes != NO_NEIGHBOUR
        while unexpanded.any():
            discovered = []
            for _ in range(EXPANSIONS_PER_STEP):
                best = unexpanded.argmax(axis=1)[:, None]
                links = np.where(
                    unexpanded[rows, best],
                    layer[nodes[rows, best].ravel()],
                    NO_NEIGHBOUR,
                )
                links[visited[rows, links]] = NO_NEIGHBOUR
                visited[rows, links], unexpanded[rows, best] = True, False
                discovered.append(links)
            new_nodes = np.hstack(discovered)
            scores = np.hstack([scores, self._scores(queries, new_nodes)])
            nodes = np.hstack([nodes, new_nodes])
            unexpanded = np.hstack([unexpanded, new_nodes != NO_NEIGHBOUR])
            best = np.argsort(-scores, axis=1)[:, :beam]
            nodes = nodes[rows, best]
            scores = scores[rows, best]
            unexpanded = unexpanded[rows, best]
        return nodes

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.matvec(self.vectors.take(nodes, axis=0), queries)
        return np.where(nodes == NO_NEIGHBOUR, -np.inf, scores)

"""The second level of spatial partitioning: a task splits its region into tiles of bounded size.

Tiles are the leaves of a k-d tree. Distances are computed against one tile at a time, and nearby
tiles are found by traversing the tree's bounding boxes, so the work per point does not grow with
the size of the region.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from patronlens.clustering.distances import squared_gap_to_box

TILE_ROWS = 1024

# The indices of a batch of queries, and the indices of the tile's points to compare them against.
TileMatch = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Tiles:
    """A k-d tree node, which is either a leaf (one tile) or has two children.

    Attributes:
        members: The indices of the node's points.
        low: The lower corner of the bounding box.
        high: The upper corner of the bounding box.
        halves: The child nodes; empty for a leaf.
        cut: The split axis and threshold.
    """

    members: np.ndarray
    low: np.ndarray
    high: np.ndarray
    halves: tuple["Tiles", ...] = ()
    cut: tuple[int, float] = (0, np.inf)

    @classmethod
    def of(cls, points: np.ndarray, members: np.ndarray | None = None) -> "Tiles":
        """Build a tree over all points, or those indexed by ``members``. Requires at least one."""
        members = np.arange(len(points)) if members is None else members
        if len(members) <= TILE_ROWS:
            coords = np.ascontiguousarray(points.take(members, axis=0).T)
            return cls(members, coords.min(axis=1), coords.max(axis=1))
        sample = points[members[:: max(len(members) // 256, 1)]]
        split = find_best_split(sample, len(sample) * TILE_ROWS / len(members) / 3)
        above = (
            points[members, split[0]] > split[1]
            if split
            else np.arange(len(members)) % 2 == 1
        )
        children = cls.of(points, members[~above]), cls.of(points, members[above])
        return cls._around(members, children, split or cls.cut)

    def keeping(self, points: np.ndarray, is_active: np.ndarray) -> "Tiles | None":
        """Prune the tree to the active points, which may have moved, and merge undersized tiles."""
        members = self.members[is_active[self.members]]
        if len(members) <= TILE_ROWS:
            return self.of(points, members) if len(members) else None
        children = tuple(
            filter(None, (child.keeping(points, is_active) for child in self.halves))
        )
        return (
            self._around(members, children, self.cut)
            if len(children) == 2
            else children[0]
        )

    def each(self) -> Iterator[np.ndarray]:
        """Yield the point indices of every tile."""
        if not self.halves:
            yield self.members
        for child in self.halves:
            yield from child.each()

    def homes(
        self, queries: np.ndarray, rows: np.ndarray | None = None
    ) -> Iterator[TileMatch]:
        """Group all queries, or those indexed by ``rows``, by the tile that they fall into."""
        rows = np.arange(len(queries)) if rows is None else rows
        if not len(rows):
            return
        if not self.halves:
            yield rows, self.members
            return
        above = queries[rows, self.cut[0]] > self.cut[1]
        for child, mask in zip(self.halves, (~above, above)):
            yield from child.homes(queries, rows[mask])

    def meetings(
        self,
        queries: np.ndarray,
        reach: np.ndarray,
        filter_queries: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> Iterator[TileMatch]:
        """Pair each query with its own tile, then with every other within squared radius ``reach``.

        The caller may shrink ``reach`` in place while iterating, to prune the search. When searching
        the other tiles, ``filter_queries`` receives query indices and a node's point indices, and
        returns the queries that still need to search that node.
        """
        own_tile = np.empty(len(queries), np.int64)
        for rows, members in self.homes(queries):
            own_tile[rows] = members[0]
            yield rows, members
        coords = np.ascontiguousarray(queries.T)
        stack = [
            (child, self.cut[0], np.flatnonzero(reach >= 0)) for child in self.halves
        ]
        while stack:
            node, axis, rows = stack.pop()
            if filter_queries:
                rows = filter_queries(rows, node.members)
            # Testing only the split axis is cheap and prunes most queries during the descent.
            axis_coords = coords[axis].take(rows)[None]
            sq_distances = squared_gap_to_box(
                axis_coords, node.low[axis, None], node.high[axis, None]
            )
            rows = rows[sq_distances <= reach[rows]]
            if len(rows) and node.halves:
                stack += [(child, node.cut[0], rows) for child in node.halves]
            elif len(rows):
                rows = rows[own_tile[rows] != node.members[0]]
                sq_distances = squared_gap_to_box(
                    coords.take(rows, axis=1), node.low, node.high
                )
                if len(rows := rows[sq_distances <= reach[rows]]):
                    yield rows, node.members

    @classmethod
    def _around(
        cls,
        members: np.ndarray,
        children: tuple["Tiles", ...],
        split: tuple[int, float],
    ) -> "Tiles":
        left, right = children
        box = np.minimum(left.low, right.low), np.maximum(left.high, right.high)
        return cls(members, *box, children, split)


def find_best_split(points: np.ndarray, min_size: float) -> tuple[int, float] | None:
    """Return the axis and threshold that best separate the points, or None if all are equal.

    Prefers wide gaps, such as those between the values of count features. Where possible, leaves at
    least ``min_size`` points on each side.
    """
    sorted_coords = np.sort(points, axis=0)
    size = len(points)
    left_size = np.arange(1, size)[:, None]
    gap = np.diff(sorted_coords, axis=0)
    centred_cumsum = np.cumsum(sorted_coords - sorted_coords.mean(axis=0), axis=0)[:-1]
    separation = np.abs(centred_cumsum) / np.sqrt(left_size * (size - left_size))
    balanced = np.minimum(left_size, size - left_size) >= max(size / 16, min_size)
    for allowed in (balanced & (gap > 0), gap > 0):
        if allowed.any():
            score = np.where(allowed, separation * (separation + 2 * gap), -1)
            row, axis = np.unravel_index(score.argmax(), score.shape)
            below, above = sorted_coords[row : row + 2, axis]
            return axis, min((below + above) / 2, np.nextafter(above, below))
    return None

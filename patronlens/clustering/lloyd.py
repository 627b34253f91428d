"""Lloyd's algorithm: assign every point to its nearest centre, then update the centres to the means.

One pass over the points advances any number of runs and returns only their per-cluster sums.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from patronlens.clustering.blocks import Block, collect_block, map_blocks, take
from patronlens.clustering.distances import chunk_slices, nearest, squared_distance
from patronlens.clustering.points import Points
from patronlens.functions.expressions import aliased_exprs

MAX_ITERATIONS = 300
MAX_COLLECTED_PARTITIONS = 64
# Up to this many centres, a matrix product computes the per-cluster sums faster than np.bincount.
SMALL_K_THRESHOLD = 16
# Centres whose squared distances differ by less than this are tied, and the lowest index wins.
TIE_TOLERANCE = 1e-12

# Once at most this fraction of the points is reassigned, only boundary points are scanned: those
# that could change cluster if the centres moved LOOKAHEAD_STEPS times as far as in their last step.
BOUNDARY_THRESHOLD = 0.01
LOOKAHEAD_STEPS = 6
MAX_COLLECTED_BORDER = 16_384

_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Split:
    """Cluster statistics from one assignment step. Every array has one entry per cluster.

    Attributes:
        anchors: The centres that the points were assigned to.
        sums: The per-cluster coordinate sums, followed by the sum of squared norms and the count.
        first_ids: The lowest point id in each cluster.
    """

    anchors: np.ndarray
    sums: np.ndarray
    first_ids: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of points in each cluster."""
        return self.sums[:, -1].astype(np.int64)

    @cached_property
    def centroids(self) -> np.ndarray:
        """The mean of each cluster; an empty cluster keeps its centre from ``anchors``."""
        sizes = self.sums[:, -1:]
        return np.where(
            sizes > 0, self.sums[:, :-2] / np.maximum(sizes, 1), self.anchors
        )

    @cached_property
    def inertia(self) -> float:
        """The sum of all points' squared distances to their centroids."""
        return max(
            0.0,
            float(self.sums[:, -2].sum() - (self.sums[:, :-2] * self.centroids).sum()),
        )

    @property
    def numbers(self) -> np.ndarray:
        """Zero-based cluster labels, ordered by each cluster's lowest point id."""
        return self.first_ids.argsort().argsort()


class KMeansRun(NamedTuple):
    """A k-means run with initial centres ``start``.

    An empty cluster is reseeded at the candidate in ``spares`` farthest from the other centres.
    Without ``spares``, it keeps its centre.
    """

    start: np.ndarray
    spares: np.ndarray | None = None


class LloydStep(NamedTuple):
    """The ``centres`` to assign points to, and the ``earlier`` ones, used to count reassignments.

    If the centres differ from the ``means`` of the previous clusters (over-relaxation),
    reassignments are counted against the means instead.
    """

    centres: np.ndarray
    earlier: np.ndarray | None = None
    means: np.ndarray | None = None


def assign_clusters(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    squared_norms = np.square(centres).sum(axis=1, keepdims=True)
    priority = np.arange(len(centres), 0, -1, dtype=np.int32)[:, None]
    labels = np.empty(len(points), dtype=np.int64)
    for chunk in chunk_slices(len(points), len(centres)):
        scores = (-2 * centres) @ points[chunk].T
        scores += squared_norms
        is_nearest = scores <= scores.min(axis=0) + TIE_TOLERANCE
        labels[chunk] = len(centres) - (is_nearest * priority).max(axis=0)
    return labels


def run_lloyd_steps(
    points: Points | Block, steps: Sequence[LloydStep]
) -> list[tuple[Split, int]]:
    """Run all steps in one pass over distributed or collected points.

    Returns the cluster statistics and the number of reassigned points for each step.
    """
    if not isinstance(points, Points):
        return _merge_cluster_stats(_accumulate_cluster_stats([points], steps), steps)
    schema = {
        "slot": "bigint",
        "sums": "array<double>",
        "moved": "bigint",
        "first_id": "bigint",
    }
    stats_df = map_blocks(
        points.spread, lambda blocks: [_accumulate_cluster_stats(blocks, steps)], schema
    )
    if points.spread.rdd.getNumPartitions() > MAX_COLLECTED_PARTITIONS:
        sums_sql = ", ".join(
            f"sum(sums[{index}])" for index in range(steps[0].centres.shape[1] + 2)
        )
        agg_exprs = aliased_exprs(
            sums=f"array({sums_sql})", moved="sum(moved)", first_id="min(first_id)"
        )
        stats_df = stats_df.groupBy("slot").agg(*agg_exprs)
    return _merge_cluster_stats(collect_block(stats_df), steps)


def refine_runs(
    points: Points,
    runs: Sequence[KMeansRun],
    tolerance: float = 0.0,
    max_passes: int = MAX_ITERATIONS,
    overshoot: float = 0.0,
) -> list[Split]:
    """Iterate all runs in shared passes and return the final cluster statistics of each.

    A run converges when at most the fraction ``tolerance`` of the points is nearer to another
    centroid than to its own. After the first update, centres are over-relaxed: they move past their
    means by the fraction ``overshoot`` of the step. Values below 1 still lower the inertia, and
    save passes.
    """
    splits = [
        split
        for split, _ in run_lloyd_steps(points, [LloydStep(run.start) for run in runs])
    ]
    active = list(range(len(runs)))
    for iteration in range(max_passes - 1):
        if not active:
            break
        steps = [
            _next_step(splits[i], runs[i].spares, overshoot if iteration else 0)
            for i in active
        ]
        for index, (split, num_moved) in zip(
            list(active), run_lloyd_steps(points, steps)
        ):
            reseeded = runs[index].spares is not None and not splits[index].sizes.all()
            if num_moved <= tolerance * split.sizes.sum() and not reseeded:
                active.remove(index)
            else:
                splits[index] = split
    return splits


def run_until_converged(
    points: Points, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the assignment centres and centroids at convergence, or after ``MAX_ITERATIONS``.

    Most iterations reassign only a few points. While no centre shifts by more than ``max_shift``, a
    point whose own centre is nearer than any other by over twice that cannot change cluster, so
    those iterations scan only the boundary points, with exactly the same result.
    """
    if not len(centres):
        return centres, centres
    ((split, num_moved),) = run_lloyd_steps(points, [LloydStep(centres)])
    candidates = points
    interior_sums = 0.0
    base_centres = centres
    max_shift = -1.0
    for _ in range(MAX_ITERATIONS - 1):
        if _max_centre_shift(base_centres, split.centroids) > max_shift:
            candidates = points
            interior_sums = 0.0
            max_shift = -1.0
            if num_moved <= BOUNDARY_THRESHOLD * points.count:
                base_centres = split.anchors
                max_shift = LOOKAHEAD_STEPS * _max_centre_shift(
                    base_centres, split.centroids
                )
                candidates = _select_boundary_points(
                    points, base_centres, 2 * max_shift + 1e-9
                )
                interior_sums = (
                    split.sums
                    - run_lloyd_steps(candidates, [LloydStep(base_centres)])[0][0].sums
                )
        ((partial_split, num_moved),) = run_lloyd_steps(
            candidates, [LloydStep(split.centroids, split.anchors)]
        )
        if not num_moved:
            break
        split = Split(
            partial_split.anchors,
            interior_sums + partial_split.sums,
            partial_split.first_ids,
        )
    return split.anchors, split.centroids


def _max_centre_shift(before: np.ndarray, after: np.ndarray) -> float:
    return np.sqrt(squared_distance(before, after).max())


def _select_boundary_points(
    points: Points, centres: np.ndarray, margin: float
) -> Points | Block:
    def filter_partition(blocks: Iterator[Block]) -> Iterator[Block]:
        for block in blocks:
            _, distances = nearest(block["point"], centres, 2)
            yield take(block, distances[:, -1] - distances[:, 0] <= margin)

    boundary_df = map_blocks(points.spread, filter_partition, dict(points.rows.dtypes))
    boundary = Points.stored(boundary_df.hint("rebalance", "id"))
    return (
        collect_block(boundary.rows)
        if boundary.count <= MAX_COLLECTED_BORDER
        else boundary
    )


def _init_cluster_stats(steps: Sequence[LloydStep]) -> tuple[Block, list[slice]]:
    """Return an empty accumulator with one slot per centre per step, and each step's slice."""
    ends = np.cumsum([len(step.centres) for step in steps])
    stats = {
        "slot": np.arange(ends[-1]),
        "sums": np.zeros((ends[-1], steps[0].centres.shape[1] + 2)),
        "moved": np.zeros(ends[-1], dtype=np.int64),
        "first_id": np.full(ends[-1], _NO_ID),
    }
    return stats, [
        slice(end - len(step.centres), end) for step, end in zip(steps, ends)
    ]


def _accumulate_cluster_stats(
    blocks: Iterable[Block], steps: Sequence[LloydStep]
) -> Block:
    stats, step_slices = _init_cluster_stats(steps)
    for block in filter(lambda block: len(block["id"]), blocks):
        points = block["point"]
        terms = np.array(
            [*points.T, np.square(points).sum(axis=1), np.ones(len(points))]
        )
        terms *= block.get("weight", 1)
        for slots, (centres, previous_centres, means) in zip(step_slices, steps):
            labels = assign_clusters(points, centres)
            new_labels = labels if means is None else assign_clusters(points, means)
            old_labels = (
                -1
                if previous_centres is None
                else assign_clusters(points, previous_centres)
            )
            stats["moved"][slots.start] += np.count_nonzero(new_labels != old_labels)
            stats["sums"][slots] += _sums_by_label(terms, labels, len(centres))
            np.minimum.at(stats["first_id"][slots], labels, block["id"])
    return stats


def _sums_by_label(
    terms: np.ndarray, labels: np.ndarray, num_clusters: int
) -> np.ndarray:
    if num_clusters <= SMALL_K_THRESHOLD:
        return (labels == np.arange(num_clusters)[:, None]).astype(float) @ terms.T
    return np.transpose([np.bincount(labels, term, num_clusters) for term in terms])


def _merge_cluster_stats(
    partials: Block, steps: Sequence[LloydStep]
) -> list[tuple[Split, int]]:
    total, step_slices = _init_cluster_stats(steps)
    for name, merge in (("sums", np.add), ("moved", np.add), ("first_id", np.minimum)):
        merge.at(
            total[name],
            partials["slot"],
            partials[name].reshape(-1, *total[name].shape[1:]),
        )
    return [
        (
            Split(step.centres, total["sums"][slots], total["first_id"][slots]),
            total["moved"][slots].sum(),
        )
        for step, slots in zip(steps, step_slices)
    ]


def _next_step(split: Split, spares: np.ndarray | None, overshoot: float) -> LloydStep:
    centres = split.centroids.copy()
    non_empty = split.sizes > 0
    if overshoot and non_empty.all():
        return LloydStep(
            centres + overshoot * (centres - split.anchors), split.anchors, centres
        )
    for cluster in () if spares is None else np.flatnonzero(~non_empty):
        min_sq_distances = squared_distance(spares[:, None], centres[non_empty]).min(
            axis=1
        )
        centres[cluster], non_empty[cluster] = spares[min_sq_distances.argmax()], True
    return LloydStep(centres, split.anchors)

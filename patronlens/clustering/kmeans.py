"""K-Means with restarts, all sharing the same passes over the data.

Fitting ten restarts for each of nine cluster counts sequentially, as MLlib would, scans the points
thousands of times. Here each pass advances every unconverged run. Centres are initialised with
k-means++ (Arthur and Vassilvitskii, 2007) on a weighted sample drawn by hashed id, so the result is
independent of partitioning. Every run is then fitted to convergence on the full dataset.
"""

from collections.abc import Iterable, Sequence
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, expr, get

from patronlens.clustering.blocks import Block
from patronlens.clustering.distances import squared_distance
from patronlens.clustering.lloyd import (
    TIE_TOLERANCE,
    KMeansRun,
    Split,
    run_until_converged,
    refine_runs,
)
from patronlens.clustering.points import Points
from patronlens.functions.expressions import (
    with_columns_evaluated_once,
    typed_literal,
    double,
    quote_identifier,
)
from patronlens.operators.sampling import SEED
from patronlens.schema import Z_COLUMNS
from patronlens.sources.tables import collect_summary

DEFAULT_NUM_CLUSTERS = 5
CLUSTER_COUNTS = range(2, 11)
NUM_STARTS = 10
# A run has converged when at most this fraction of the points would still change cluster.
TOLERANCE = 0.004
OVER_RELAXATION = 0.8
SEEDING_SAMPLE = 2048


def kmeans(
    points: Points,
    k: int = DEFAULT_NUM_CLUSTERS,
    starts: int = NUM_STARTS,
    seed: int = SEED,
) -> Split:
    """Return the clustering with the lowest inertia among ``starts`` runs.

    The result has fewer than ``k`` clusters only if there are too few points.
    """
    return fit_kmeans_for_each_k(points, [k], starts, seed)[k]


def fit_kmeans_for_each_k(
    points: Points,
    ks: Iterable[int] = CLUSTER_COUNTS,
    starts: int = NUM_STARTS,
    seed: int = SEED,
) -> dict[int, Split]:
    """Fit K-Means for several cluster counts at once. Each result matches a standalone fit."""
    return {
        k: _select_lowest_inertia(splits)
        for k, splits in fit_starts(points, ks, starts, seed).items()
    }


def fit_starts(
    points: Points, ks: Iterable[int], starts: int, seed: int
) -> dict[int, list[Split]]:
    """Return the final clustering of every restart, keyed by cluster count."""
    ks, sample = list(ks), points.coreset(SEEDING_SAMPLE, seed)
    runs = [
        run for k in ks for run in _init_runs(points.top_up(sample, k), k, starts, seed)
    ]
    splits = refine_runs(points, runs, TOLERANCE, overshoot=OVER_RELAXATION)
    return dict(zip(ks, map(list, batched(splits, starts))))


def kmeans_from_labels(
    df: DataFrame, label_col: str, name: str, columns: Sequence[str] = Z_COLUMNS
) -> DataFrame:
    """Run K-Means from the centroids of the ``label_col`` groups until no assignment changes.

    Adds ``centroid_distance`` and the column ``name``, which identifies the final cluster by the
    label of the group that initialised it. The result is deterministic.
    """
    means_df = (
        df.dropna(subset=label_col).groupBy(label_col).agg(array(*map(avg, columns)))
    )
    centres_by_label = dict(sorted(collect_summary(means_df, "labels")))
    initial_centres = np.array(list(centres_by_label.values())).reshape(
        len(centres_by_label), len(columns)
    )
    assignment_centres, centroids = run_until_converged(
        Points.of(df, columns), initial_centres
    )
    assigned_df = with_nearest_centre(df, assignment_centres, name, columns)
    distance_df = with_centroid_distance(assigned_df, centroids, name, columns)
    labels = typed_literal(
        list(centres_by_label), f"array<{dict(df.dtypes)[label_col]}>"
    )
    return distance_df.withColumn(name, get(labels, col(name)))


def with_cluster(
    df: DataFrame,
    split: Split,
    name: str = "cluster_no",
    columns: Sequence[str] = Z_COLUMNS,
) -> DataFrame:
    """Add each point's cluster number under the fitted clustering ``split``."""
    cluster_numbers = typed_literal(split.numbers.tolist(), "array<int>")
    assigned_df = with_nearest_centre(df, split.anchors, name, columns)
    return assigned_df.withColumn(name, get(cluster_numbers, col(name)))


def with_nearest_centre(
    df: DataFrame, centres: np.ndarray, name: str, columns: Sequence[str] = Z_COLUMNS
) -> DataFrame:
    """Add the index of the nearest centre (lowest on ties), or null if any coordinate is null."""
    if not len(centres):
        return df.withColumn(name, expr("int(NULL)"))
    # Non-nullable coordinates avoid a null check in each of the many terms of the generated code.
    coord_cols = {
        f"_x{i}": expr(f"coalesce({quote_identifier(c)}, double('nan'))")
        for i, c in enumerate(columns)
    }
    distance_cols = {
        f"_d{i}": expr(
            " + ".join(
                f"pow({x} - {double(value)}, 2)" for x, value in zip(coord_cols, centre)
            )
        )
        for i, centre in enumerate(centres)
    }
    tie_threshold = expr(
        f"least({', '.join(distance_cols)}, double('inf')) + {double(TIE_TOLERANCE)}"
    )
    when_clauses = " ".join(
        f"WHEN {d} <= _least THEN {index}" for index, d in enumerate(distance_cols)
    )
    distance_df = (
        df.withColumns(coord_cols)
        .withColumns(distance_cols)
        .withColumn("_least", tie_threshold)
    )
    assigned_df = with_columns_evaluated_once(
        distance_df, **{name: expr(f"CASE {when_clauses} END")}
    )
    return assigned_df.drop(*coord_cols, *distance_cols, "_least")


def with_centroid_distance(
    df: DataFrame,
    centroids: np.ndarray,
    index_col: str,
    columns: Sequence[str] = Z_COLUMNS,
) -> DataFrame:
    """Add ``centroid_distance``, the distance to the centroid indexed by ``index_col``."""
    assigned_centroid = get(
        typed_literal(centroids.tolist(), "array<array<double>>"), col(index_col)
    )
    squared_diffs = (
        f"pow({quote_identifier(name)} - get(_own, {axis}), 2)"
        for axis, name in enumerate(columns)
    )
    distance = expr(f"sqrt({' + '.join(squared_diffs)})")
    return (
        df.withColumn("_own", assigned_centroid)
        .withColumn("centroid_distance", distance)
        .drop("_own")
    )


def _select_lowest_inertia(splits: Sequence[Split]) -> Split:
    min_inertia = min(split.inertia for split in splits)
    # The tolerance stops floating-point summation order from breaking ties between clusterings.
    return next(split for split in splits if split.inertia <= min_inertia * (1 + 1e-9))


def _init_runs(sample: Block, k: int, starts: int, seed: int) -> list[KMeansRun]:
    fallback_centres = sample["point"]
    if not len(fallback_centres):
        return [KMeansRun(fallback_centres)] * starts
    return [
        KMeansRun(
            _init_kmeans_plus_plus(
                sample, k, np.random.default_rng([seed, k, i]), farthest=i == 1
            ),
            fallback_centres,
        )
        for i in range(starts)
    ]


def _init_kmeans_plus_plus(
    sample: Block, k: int, rng: np.random.Generator, farthest: bool
) -> np.ndarray:
    """Pick centres with greedy k-means++, taking the best of a few cost-weighted draws each time.

    With ``farthest``, the farthest point is picked instead. One restart uses this to try giving
    each outlier its own cluster.
    """
    points = sample["point"]
    weights = sample["weight"]
    centres = rng.choice(points, 1, p=weights / weights.sum())
    costs = weights * squared_distance(points, centres)
    while len(centres) < k and costs.any():
        if farthest:
            candidates = points[[np.argmax(costs / weights)]]
        else:
            candidates = rng.choice(points, 2 + int(np.log(k)), p=costs / costs.sum())
        candidate_costs = np.minimum(
            costs, weights * squared_distance(candidates[:, None], points)
        )
        best_idx = candidate_costs.sum(axis=1).argmin()
        centres = np.vstack([centres, candidates[best_idx]])
        costs = candidate_costs[best_idx]
    return centres

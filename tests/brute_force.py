"""Brute-force reference implementations of clustering algorithms and metrics, for id-sorted points."""

from itertools import combinations

import numpy as np


def pairwise_distances(points):
    return np.array([np.sqrt(((points - point) ** 2).sum(axis=1)) for point in points])


def relabel_by_first_occurrence(labels):
    label_map = {}
    return [label_map.setdefault(label, len(label_map)) for label in labels]


def dbscan(points, eps, min_samples):
    is_neighbor = pairwise_distances(points) <= eps
    is_core = is_neighbor.sum(axis=1) >= min_samples
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        if labels[start] < 0:
            cluster_id, stack = labels.max() + 1, [start]
            while stack:
                reached = is_neighbor[stack.pop()] & (labels < 0)
                labels[reached] = cluster_id
                stack += list(np.flatnonzero(reached & is_core))
    return labels.tolist(), is_core.tolist()


def ward(points):
    """Return Ward merges as (left index, right index, height, size), merging the lowest-cost pair first."""
    centroids = points.copy()
    sizes = np.ones(len(points))
    is_active = np.ones(len(points), dtype=bool)
    costs = np.array([((points - point) ** 2).sum(axis=1) for point in points])
    np.fill_diagonal(costs, np.inf)
    min_costs, merges = costs.min(axis=1), []
    for _ in range(len(points) - 1):
        left = min_costs.argmin()
        right = costs[left].argmin()
        size = sizes[left] + sizes[right]
        merges.append((left, right, np.sqrt(costs[left, right]), int(size)))
        centroids[left] += (centroids[right] - centroids[left]) * (sizes[right] / size)
        sizes[left], is_active[right] = size, False
        is_stale = np.isfinite(min_costs) & (
            np.minimum(costs[left], costs[right]) == min_costs
        )
        new_costs = (
            2
            * size
            * sizes
            / (size + sizes)
            * ((centroids - centroids[left]) ** 2).sum(axis=1)
        )
        costs[left] = costs[:, left] = np.where(is_active, new_costs, np.inf)
        costs[left, left] = costs[right] = costs[:, right] = np.inf
        min_costs = np.minimum(min_costs, costs[left])
        min_costs[is_stale] = costs[is_stale].min(axis=1)
    return merges


def cut(merges, k):
    labels = np.arange(len(merges) + 1)
    for left, right, _, _ in merges[: max(len(merges) + 1 - k, 0)]:
        labels[labels == right] = left
    return relabel_by_first_occurrence(labels)


def groups(points, labels):
    return [points[np.array(labels) == label] for label in sorted(set(labels))]


def inertia(points, labels):
    return sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum()
        for cluster in groups(points, labels)
    )


def lloyd(points, centroids):
    centroids, labels = np.array(centroids), None
    for _ in range(300):
        previous_labels = labels
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return labels


def best_kmeans_inertia(points, k):
    rng = np.random.default_rng(7)
    initializations = (rng.choice(points, k, replace=False) for _ in range(10))
    return min(
        inertia(points, lloyd(points, centroids)) for centroids in initializations
    )


def silhouette_scores(points, labels):
    distances, (unique_labels, cluster_idx) = pairwise_distances(points), np.unique(
        labels, return_inverse=True
    )
    sizes = np.bincount(cluster_idx)
    row_idx = np.arange(len(points))
    distance_sums = np.column_stack(
        [
            distances[:, cluster_idx == cluster].sum(axis=1)
            for cluster in range(len(unique_labels))
        ]
    )
    intra_dist = distance_sums[row_idx, cluster_idx] / np.maximum(
        sizes[cluster_idx] - 1, 1
    )
    distance_sums[row_idx, cluster_idx] = np.inf
    inter_dist = (distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[cluster_idx] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )


def calinski_harabasz(points, labels):
    within_ss = inertia(points, labels)
    k = len(set(labels))
    between_ss = inertia(points, [0] * len(points)) - within_ss
    return between_ss / (k - 1) / (within_ss / (len(points) - k))


def davies_bouldin(points, labels):
    clusters = groups(points, labels)
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    scatter = np.array(
        [np.linalg.norm(c - c.mean(axis=0), axis=1).mean() for c in clusters]
    )
    centroid_distances = pairwise_distances(centroids) + np.diag(
        np.full(len(clusters), np.inf)
    )
    return ((scatter[:, None] + scatter) / centroid_distances).max(axis=1).mean()


def adjusted_rand(labels_a, labels_b):
    same_cluster_a, same_cluster_b = (
        np.array([a == b for a, b in combinations(labels, 2)])
        for labels in (labels_a, labels_b)
    )
    expected_index = same_cluster_a.sum() * same_cluster_b.mean()
    max_index = (same_cluster_a.sum() + same_cluster_b.sum()) / 2
    return ((same_cluster_a & same_cluster_b).sum() - expected_index) / (
        max_index - expected_index
    )

"""Test K-Means on small datasets, including edge cases."""

import numpy as np
import pytest

from patronlens.clustering import kmeans, lloyd
from patronlens.clustering.points import Points
from patronlens.sources.tables import create_local_df
from tests import brute_force
from tests.support import collect_column, create_points_df


def generate_separated_blobs(num_blobs):
    rng = np.random.default_rng(1)
    true_labels = rng.integers(num_blobs, size=400)
    return (
        20 * np.eye(num_blobs)[true_labels] + rng.normal(size=(400, num_blobs)),
        true_labels,
    )


def test_recovers_separated_blobs(spark):
    points, true_labels = generate_separated_blobs(5)
    fit = kmeans.kmeans(create_points_df(spark, points))
    labels = fit.numbers[lloyd.assign_clusters(points, fit.anchors)]
    assert labels.tolist() == brute_force.relabel_by_first_occurrence(true_labels)
    assert fit.inertia == pytest.approx(brute_force.inertia(points, true_labels))


def test_all_initializations_converge_on_full_dataset_for_every_k(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SEEDING_SAMPLE", 100)
    features = np.random.default_rng(5).exponential(size=(1000, 3))
    points = create_points_df(spark, features)
    fits_by_k = kmeans.fit_starts(
        points, kmeans.CLUSTER_COUNTS, kmeans.NUM_STARTS, kmeans.SEED
    )
    assert {k: len(fits) for k, fits in fits_by_k.items()} == dict.fromkeys(
        range(2, 11), 10
    )
    for fit in (fit for fits in fits_by_k.values() for fit in fits):
        labels = lloyd.assign_clusters(features, fit.anchors)
        assert fit.inertia == pytest.approx(brute_force.inertia(features, labels))
        assert (
            np.mean(lloyd.assign_clusters(features, fit.centroids) != labels)
            <= kmeans.TOLERANCE
        )
    assert kmeans.kmeans(points).inertia == pytest.approx(
        min(fit.inertia for fit in fits_by_k[5])
    )


def test_fit_does_not_depend_on_partitioning(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SEEDING_SAMPLE", 100)
    points = create_points_df(spark, np.random.default_rng(2).normal(size=(600, 3)))
    baseline_fit = kmeans.kmeans(points, 4, starts=3)
    monkeypatch.setattr(lloyd, "MAX_COLLECTED_PARTITIONS", 2)
    repartitioned_fit = kmeans.kmeans(
        Points.stored(points.rows.repartition(7)), 4, starts=3
    )
    assert repartitioned_fit.centroids == pytest.approx(baseline_fit.centroids)
    assert repartitioned_fit.first_ids.tolist() == baseline_fit.first_ids.tolist()


def test_finds_rare_points_among_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SEEDING_SAMPLE", 10)
    fit = kmeans.kmeans(create_points_df(spark, [0] * 3000 + [10, 20, 30, 40]))
    assert sorted(fit.sizes) == [1, 1, 1, 1, 3000]


def test_outliers_form_singleton_clusters(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "SEEDING_SAMPLE", 50)
    points = np.random.default_rng(4).normal(size=(5000, 3))
    points[[17, 4000]] = [[0, 0, 90], [0, 95, 0]]
    assert sorted(kmeans.kmeans(create_points_df(spark, points), 3).sizes) == [
        1,
        1,
        4998,
    ]


@pytest.mark.parametrize(
    ("points", "sizes"), [([], []), ([2, 2, 2], [3]), ([1, 2, 2], [1, 2])]
)
def test_fewer_distinct_points_than_clusters(spark, points, sizes):
    assert sorted(kmeans.kmeans(create_points_df(spark, points)).sizes) == sizes


def test_empty_cluster_is_reseeded_only_when_requested(spark):
    points = create_points_df(spark, [0, 1, 10, 11])
    initial_centroids = np.array([[5.0], [100.0]])
    runs = [
        lloyd.KMeansRun(initial_centroids),
        lloyd.KMeansRun(initial_centroids, spares=np.array([[0.0], [10.0]])),
    ]
    default_fit, reseeded_fit = lloyd.refine_runs(points, runs)
    assert default_fit.centroids.tolist() == [[5.5], [100.0]]
    assert reseeded_fit.centroids.tolist() == [[10.5], [0.5]]


def test_ties_resolve_to_first_centroid(spark):
    df = create_local_df(spark, [(1, 0.2), (2, 0.25), (3, None)], "id bigint, x double")
    centroids = np.array([[0.1], [0.3]])
    assert collect_column(
        kmeans.with_nearest_centre(df, centroids, "nearest", ["x"]), "nearest"
    ) == [0, 1, None]
    assert lloyd.assign_clusters(np.array([[0.2], [0.25]]), centroids).tolist() == [
        0,
        1,
    ]


@pytest.mark.parametrize("collected_border", [0, 10_000])
def test_kmeans_from_labels_matches_brute_force_lloyd(
    spark, monkeypatch, collected_border
):
    monkeypatch.setattr(lloyd, "MAX_COLLECTED_BORDER", collected_border)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(1500, 2))
    initial_labels = rng.choice(list("abcd"), 1500)
    rows = (
        (point_id, label, *point)
        for point_id, (label, point) in enumerate(zip(initial_labels, points))
    )
    df = create_local_df(spark, rows, "id bigint, start string, x double, y double")
    refined_df = kmeans.kmeans_from_labels(df, "start", "cluster", ["x", "y"])
    centroids = [
        group.mean(axis=0) for group in brute_force.groups(points, initial_labels)
    ]
    assert collect_column(refined_df, "cluster") == [
        "abcd"[i] for i in brute_force.lloyd(points, centroids)
    ]

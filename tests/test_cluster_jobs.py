"""Test the clustering jobs on sample customers against brute-force results on SQL-derived features."""

from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pytest

from patronlens.clustering import ward
from patronlens.operators.reports import KEY_MEASURES, PROFILE_MEASURES
from patronlens.plans import clusters, streams
from patronlens.plans.exports_sql import EXPORTED_CUSTOMERS
from patronlens.plans.preparation_sql import (
    CLEAN_CUSTOMERS,
    CLEANING_AUDIT,
    CLUSTER_FEATURES,
    FEATURE_MATRIX,
    INCOME_VALUE,
    STANDARDIZE_FEATURES,
)
from patronlens.plans.segments_sql import LABELLED_CUSTOMERS
from patronlens.schema import (
    CAMPAIGN_COLUMNS,
    CHANNEL_COLUMNS,
    SPEND_COLUMNS,
    Z_COLUMNS,
)
from patronlens.sources.store import read_table
from tests import brute_force
from tests.support import collect_column, run_sql

Z = list(Z_COLUMNS)


@cache
def by_id(sql, folder):
    return run_sql(sql, folder).to_pandas().set_index("id").sort_index()


def result(job, spark, folder, **options):
    """Run a job and return its output indexed and sorted by id, asserting one row per point."""
    result_pdf = job(spark, folder, **options).toPandas().set_index("id").sort_index()
    assert result_pdf.index.equals(by_id(STANDARDIZE_FEATURES, folder).index)
    return result_pdf


@pytest.fixture(scope="module")
def points(data_dir):
    return np.ascontiguousarray(by_id(STANDARDIZE_FEATURES, data_dir))


@pytest.fixture(scope="module")
def tree(points):
    return brute_force.ward(points)


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("kmeans"))


@pytest.fixture(scope="module")
def fitted(spark, data_dir, model_dir):
    return result(clusters.kmeans_clusters, spark, data_dir, output_dir=model_dir)


@pytest.fixture(scope="module")
def centroids(points, fitted):
    return np.array(
        [group.mean(axis=0) for group in brute_force.groups(points, fitted.cluster_no)]
    )


def test_kmeans_sweep(spark, data_dir, points, centroids):
    sweep = (
        clusters.kmeans_sweep(spark, data_dir)
        .toPandas()
        .sort_values(["k", "cluster_no"])
    )
    assert sweep.cluster_no.tolist() == [
        cluster_no for k in range(2, 11) for cluster_no in range(k)
    ]
    assert sweep[sweep.k == 5][Z].to_numpy() == pytest.approx(centroids)
    for k, fit in sweep.groupby("k"):
        labels = np.linalg.norm(points[:, None] - fit[Z].to_numpy(), axis=2).argmin(
            axis=1
        )
        inertia = fit.inertia.iloc[0]
        silhouette = fit.silhouette.iloc[0]
        assert fit.customers.sum() == len(points)
        assert inertia == pytest.approx(brute_force.inertia(points, labels), rel=1e-3)
        assert inertia <= 1.02 * brute_force.best_kmeans_inertia(points, k)
        assert (
            abs(silhouette - brute_force.silhouette_scores(points, labels).mean())
            < 0.02
        )


@pytest.mark.parametrize(
    ("job", "measures"),
    [
        (clusters.kmeans_cluster_profiles, PROFILE_MEASURES),
        (clusters.cluster_key_means, KEY_MEASURES),
    ],
)
def test_cluster_means(spark, data_dir, fitted, job, measures):
    features = by_id(CLUSTER_FEATURES, data_dir).combine_first(
        by_id(CLEAN_CUSTOMERS, data_dir)
    )
    by_cluster = features.loc[fitted.index, list(measures)].groupby(fitted.cluster_no)
    actual = job(spark, data_dir).toPandas().sort_values("cluster_no")
    assert actual.customers.tolist() == by_cluster.size().tolist()
    assert actual[[f"{name}_mean" for name in measures]].values == pytest.approx(
        by_cluster.mean().values
    )


def test_kmeans_from_segments(spark, data_dir, points):
    actual = result(clusters.kmeans_from_segments, spark, data_dir)
    segments = by_id(LABELLED_CUSTOMERS, data_dir).segment[actual.index]
    labels = brute_force.lloyd(
        points, [g.mean(axis=0) for g in brute_force.groups(points, segments)]
    )
    means = np.array(
        [group.mean(axis=0) for group in brute_force.groups(points, labels)]
    )
    assert actual.segment.equals(segments)
    assert actual.cluster_name.tolist() == np.unique(segments)[labels].tolist()
    assert actual.centroid_distance.values == pytest.approx(
        np.linalg.norm(points - means[labels], axis=1)
    )


def assert_cluster_assignments(actual, records, data_dir, centroids):
    """Check z-scores and clusters in ``actual`` against raw records scored with customer table statistics."""
    audit = run_sql(CLEANING_AUDIT, data_dir).to_pandas().iloc[0]
    cleaned = by_id(CLEAN_CUSTOMERS, data_dir)
    feature_matrix = by_id(FEATURE_MATRIX, data_dir)
    divisor = (
        cleaned[list(CHANNEL_COLUMNS)].sum(axis=1).max()
        + cleaned.numwebvisitsmonth.max()
    )
    spend, purchases, accepted_campaigns = (
        records[list(columns)].sum(axis=1, skipna=False)
        for columns in (SPEND_COLUMNS, CHANNEL_COLUMNS, CAMPAIGN_COLUMNS)
    )
    income = records.income.fillna(audit.income_median)
    features = np.column_stack(
        [
            income.where(income < audit.income_p98, audit.income_p99),
            records.recency,
            accepted_campaigns,
            records.kidhome + records.teenhome,
            (purchases + records.numwebvisitsmonth) / divisor,
            (records[list(CHANNEL_COLUMNS)] > 0).sum(axis=1),
            records[["mntmeatproducts", "mntwines", "mntfruits"]].div(
                spend.where(spend != 0), axis=0
            ),
        ]
    )
    z_scores = (features - feature_matrix.mean().values) / feature_matrix.std(
        ddof=0
    ).values
    distances = np.linalg.norm(z_scores[:, None] - centroids, axis=2)
    expected = np.column_stack(
        [z_scores, distances.argmin(axis=1), distances.min(axis=1)]
    )
    expected[np.isnan(z_scores).any(axis=1)] = np.nan
    assert actual.id.tolist() == records.id.tolist()
    np.testing.assert_allclose(
        actual[[*Z, "cluster_no", "centroid_distance"]], expected, atol=1e-9
    )


@pytest.mark.parametrize("reuse_model", [False, True])
def test_score_export_clusters(spark, data_dir, centroids, model_dir, reuse_model):
    model_path = f"{model_dir}/model" if reuse_model else None
    scored_df = clusters.score_export_clusters(spark, data_dir, model_path=model_path)
    actual = scored_df.orderBy("id").toPandas()
    sql = f"SELECT * REPLACE ({INCOME_VALUE} AS income) FROM ({EXPORTED_CUSTOMERS}) ORDER BY id"
    assert_cluster_assignments(
        actual, run_sql(sql, data_dir).to_pandas(), data_dir, centroids
    )


def test_stream_cluster_assignment(spark, data_dir, centroids):
    actual = (
        streams.stream_cluster_assignment(spark, data_dir)
        .orderBy("update_id")
        .toPandas()
    )
    sql = f"""SELECT DISTINCT * REPLACE ({INCOME_VALUE} AS income) FROM profile_updates
        WHERE NOT is_deleted ORDER BY update_id"""
    assert_cluster_assignments(
        actual, run_sql(sql, data_dir).to_pandas(), data_dir, centroids
    )


def test_stored_ward_linkage_can_be_cut_again(spark, data_dir, points, tree, tmp_path):
    actual = (
        clusters.ward_linkage(spark, data_dir, str(tmp_path))
        .orderBy("merge_no")
        .toPandas()
    )
    ids = by_id(STANDARDIZE_FEATURES, data_dir).index
    expected = {
        (ids[left], ids[right], size): height for left, right, height, size in tree
    }
    heights = actual.set_index(["left_id", "right_id", "merged_size"]).height
    assert (
        heights.to_dict() == pytest.approx(expected) and heights.is_monotonic_increasing
    )
    assert (heights**2).sum() / 2 == pytest.approx((points**2).sum())
    ids_df = spark.createDataFrame(ids.to_frame())
    labelled_df = ward.cut_tree(ids_df, read_table(spark, f"{tmp_path}/linkage"), 8)
    assert collect_column(labelled_df, "cluster_no") == brute_force.cut(tree, 8)


def test_ward_clusters(spark, data_dir, tree):
    actual = result(clusters.ward_clusters, spark, data_dir)
    assert actual.cluster_no.tolist() == brute_force.cut(tree, 5)


def test_ward_cut_heights(spark, data_dir, points, tree):
    expected = [
        (k, tree[1 - k][2], brute_force.inertia(points, brute_force.cut(tree, k)))
        for k in range(2, 11)
    ]
    np.testing.assert_allclose(
        sorted(clusters.ward_cut_heights(spark, data_dir).collect()), expected
    )


def test_approx_ward_clusters(spark, data_dir, points, tree):
    actual = result(clusters.approx_ward_clusters, spark, data_dir)
    labels_by_k = {k: actual[f"cluster_{k}"].to_numpy() for k in range(2, 11)}
    for k, labels in labels_by_k.items():
        assert labels.tolist() == brute_force.relabel_by_first_occurrence(labels)
        assert max(labels) == k - 1
        exact_inertia = brute_force.inertia(points, brute_force.cut(tree, k))
        assert brute_force.inertia(points, labels) <= 1.15 * exact_inertia
    for coarse, fine in pairwise(labels_by_k.values()):
        assert len(set(zip(coarse, fine))) == len(set(fine))
        candidate_merges = (
            np.where(fine == a, b, fine) for a, b in combinations(set(fine), 2)
        )
        min_inertia = min(
            brute_force.inertia(points, labels) for labels in candidate_merges
        )
        assert brute_force.inertia(points, coarse) == pytest.approx(min_inertia)


def test_sample_customers_and_sample_dendrogram(spark, data_dir):
    sample = (
        clusters.sample_customers(spark, data_dir)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    assert sample.index.nunique() == 50 and (sample.mean().abs() < 1).all()
    assert sample.values == pytest.approx(
        by_id(STANDARDIZE_FEATURES, data_dir).loc[sample.index].values
    )
    tree = brute_force.ward(sample.to_numpy())
    actual = sorted(clusters.ward_sample_dendrogram(spark, data_dir).collect())
    expected = [
        (merge_no, sample.index[left], sample.index[right], height, size, tree[-4][2])
        for merge_no, (left, right, height, size) in enumerate(tree, 1)
    ]
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


def test_dbscan_clusters(spark, data_dir, points):
    actual = result(clusters.dbscan_clusters, spark, data_dir)
    assert (actual.cluster_no.tolist(), actual.is_core.tolist()) == brute_force.dbscan(
        points, 1.5, 5
    )


def test_approx_dbscan_clusters(spark, data_dir, points):
    actual = result(clusters.approx_dbscan_clusters, spark, data_dir)
    strict_labels, strict_core = map(np.array, brute_force.dbscan(points, 1.5, 5))
    relaxed_labels, relaxed_core = map(np.array, brute_force.dbscan(points, 1.65, 5))
    labels = actual.cluster_no.to_numpy()
    is_core = actual.is_core.to_numpy()
    assert (strict_core <= is_core).all() and (is_core <= relaxed_core).all()
    assert ((strict_labels >= 0) <= (labels >= 0)).all() and (
        (labels >= 0) <= (relaxed_labels >= 0)
    ).all()
    assert len(set(zip(strict_labels[strict_core], labels[strict_core]))) == len(
        set(strict_labels[strict_core])
    )
    assert len(set(zip(labels[is_core], relaxed_labels[is_core]))) == len(
        set(labels[is_core])
    )


def test_dbscan_distribution(spark, data_dir, points):
    labels, _ = brute_force.dbscan(points, 1.5, 5)
    expected = [
        (
            label,
            "Noise" if label < 0 else f"Cluster {label}",
            labels.count(label),
            100 * labels.count(label) / len(labels),
        )
        + (max(labels) + 1, labels.count(-1))
        for label in sorted(set(labels))
    ]
    assert sorted(clusters.dbscan_distribution(spark, data_dir).collect()) == expected


def test_dbscan_eps_sweep(spark, data_dir, points):
    rows = sorted(clusters.dbscan_eps_sweep(spark, data_dir).collect())
    assert [row.eps for row in rows] == [0.75, 1.0, 1.25, 1.5, 1.75]
    for eps, cluster_count, core_count, border_count, noise_count in rows:
        labels, is_core = brute_force.dbscan(points, eps, 5)
        assert (cluster_count, core_count, noise_count) == (
            max(labels) + 1,
            sum(is_core),
            labels.count(-1),
        )
        assert core_count + border_count + noise_count == len(points)


def test_k_distance_curve(spark, data_dir, points):
    actual = result(clusters.k_distance_curve, spark, data_dir)
    assert actual.k_distance.values == pytest.approx(
        np.sort(brute_force.pairwise_distances(points))[:, 4]
    )


def test_choose_cluster_parameters(spark, data_dir, points, tree):
    recommendations = {
        row.method: row
        for row in clusters.choose_cluster_parameters(spark, data_dir).collect()
    }
    k_values = sorted(
        recommendations[method].value
        for method in ("elbow", "silhouette", "dendrogram")
    )
    assert 2 <= recommendations["consensus"].value == k_values[1] <= 10
    height_gaps = {k: tree[1 - k][2] - tree[-k][2] for k in range(2, 11)}
    assert recommendations["dendrogram"][2:4] == pytest.approx(
        max(height_gaps.items(), key=lambda item: item[1])
    )
    _, is_core = brute_force.dbscan(points, recommendations["k_distance"].value, 5)
    assert (
        0.5
        < recommendations["k_distance"].evidence
        == pytest.approx(np.mean(is_core), abs=0.001)
    )


@pytest.fixture(scope="module")
def few_labelled(spark, small_dir):
    """Return the smallest dataset's points and their labels from each of the five methods."""
    points = np.ascontiguousarray(by_id(STANDARDIZE_FEATURES, small_dir))
    fitted = result(clusters.kmeans_clusters, spark, small_dir)
    rule_based = by_id(LABELLED_CUSTOMERS, small_dir).loc[fitted.index]
    return points, {
        "kmeans": fitted.cluster_no.tolist(),
        "ward": brute_force.cut(brute_force.ward(points), 5),
        "dbscan": brute_force.dbscan(points, 1.5, 5)[0],
        "rfm": rule_based.segment.tolist(),
        "clv": rule_based.clv_segment.tolist(),
    }


@pytest.mark.parametrize(
    ("job", "labelling"),
    [
        (clusters.kmeans_scatter_points, "kmeans"),
        (clusters.ward_scatter_points, "ward"),
        (clusters.cluster_scatter_points, "dbscan"),
    ],
)
def test_scatter_points(spark, small_dir, few_labelled, job, labelling):
    actual = result(job, spark, small_dir)
    features = by_id(CLUSTER_FEATURES, small_dir).loc[actual.index]
    label_template = "Label: Cluster {}" if labelling == "dbscan" else "Cluster: {}"
    for caption, row, label in zip(
        actual.caption, features.itertuples(), few_labelled[1][labelling]
    ):
        assert caption.split("<br>") == [
            f"Income: ${round(row.income):,}",
            f"Spending: ${row.total_spending:,}",
            f"Recency: {row.recency} days",
            "Label: Noise" if label < 0 else label_template.format(label),
        ]

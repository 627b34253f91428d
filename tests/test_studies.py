"""Test clustering with custom features and parameters, and refitting with stable cluster IDs."""

import shutil
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from patronlens.clustering.matching import solve_linear_assignment
from patronlens.clustering.study import Study
from patronlens.plans import clusters, updates
from patronlens.plans.preparation_sql import CLUSTER_FEATURES
from patronlens.plans.updates_sql import MERGE_PROFILE_UPDATES
from patronlens.sources.store import read_table
from patronlens.sources.tables import load
from tests import brute_force
from tests.support import customers, run_sql


def load_standardized_features(data_dir, features):
    features_pdf = (
        run_sql(CLUSTER_FEATURES, data_dir).to_pandas().set_index("id").sort_index()
    )
    features_pdf = features_pdf[list(features)].dropna()
    return (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)


def compute_centroids(points, labels):
    return np.array(
        [group.mean(axis=0) for group in brute_force.groups(points, labels)]
    )


@pytest.mark.parametrize(
    "features", [["age", "total_spending"], ["total_purchases", "wine_share"]]
)
def test_study_drops_only_rows_with_nulls_in_selected_features(
    spark, odd_dir, features
):
    study = Study.of(load(spark, odd_dir, "customer_profiles"), features)
    result_pdf = study.members.orderBy("id").toPandas()
    expected_pdf = load_standardized_features(odd_dir, features)
    assert result_pdf.id.tolist() == expected_pdf.index.tolist()
    assert result_pdf[[f"z_{name}" for name in features]].values == pytest.approx(
        expected_pdf.values
    )


@pytest.mark.parametrize("size", range(1, 7))
def test_linear_assignment_matches_brute_force_optimum(size):
    for gains in np.random.default_rng(size).integers(9, size=(40, size, size)):
        assignment = solve_linear_assignment(gains)
        max_gain = max(
            gains[range(size), permutation].sum()
            for permutation in permutations(range(size))
        )
        assert (
            sorted(assignment) == list(range(size))
            and gains[range(size), assignment].sum() == max_gain
        )


def test_reclustering_without_updates_preserves_assignments(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/customer_profiles.parquet", tmp_path)
    empty_updates = pq.read_table(f"{small_dir}/profile_updates.parquet").slice(0, 0)
    pq.write_table(empty_updates, tmp_path / "profile_updates.parquet")
    transitions_df = updates.recluster_after_updates(spark, str(tmp_path))
    assert transitions_df.select("status", "has_moved").distinct().collect() == [
        ("kept", False)
    ]

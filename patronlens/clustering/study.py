"""Prepare a customer table for clustering, and run K-Means, Ward and DBSCAN on it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from patronlens.clustering import dbscan, kmeans, ward
from patronlens.clustering.lloyd import Split
from patronlens.clustering.points import Points
from patronlens.functions.expressions import double, aliased_exprs
from patronlens.operators.features import FeatureSpace
from patronlens.operators.sampling import sample_rows
from patronlens.schema import FEATURES
from patronlens.session import run_concurrently

# The column that holds each algorithm's cluster labels.
ALGORITHM_COLUMNS = {
    "K-Means": "kmeans_cluster",
    "Hierarchical": "hierarchical_cluster",
    "DBSCAN": "dbscan_cluster",
}


@dataclass(frozen=True)
class Study:
    """The fitted feature ``space`` and its ``members``: customers with features and z-scores."""

    space: FeatureSpace
    members: DataFrame

    @classmethod
    def of(cls, customers_df: DataFrame, features: Sequence[str] = FEATURES) -> "Study":
        """Clean raw customer records, then derive and scale the selected features."""
        space = FeatureSpace.fit(customers_df, features)
        return cls(space, space.members(customers_df))

    @classmethod
    def labelled(
        cls,
        customers_df: DataFrame,
        add_labels: Callable[[DataFrame], DataFrame],
        features: Sequence[str] = FEATURES,
        **label_exprs: str,
    ) -> "Study":
        """Build a study with only ids, z-scores and the columns defined by ``label_exprs``.

        The expressions are evaluated on the result of applying ``add_labels`` to the full raw table.
        """
        space, labelled_df = run_concurrently(
            customers_df.sparkSession,
            lambda: FeatureSpace.fit(customers_df, features),
            lambda: add_labels(customers_df),
        )
        # Nest the labels in a struct so that a null label does not mark the record as incomplete.
        nested_df = labelled_df.select(
            *customers_df.columns, struct(*aliased_exprs(**label_exprs)).alias("labels")
        )
        return cls(
            space, space.members(nested_df).select("id", *space.columns, "labels.*")
        )

    @cached_property
    def points(self) -> Points:
        """The members' z-scores, materialized once and shared by all algorithms."""
        return Points.of(self.members, self.space.columns)

    def with_kmeans(self, fit: Split, output_column: str = "cluster_no") -> DataFrame:
        """Return the members with their cluster label from a k-means fit to ``points``."""
        return kmeans.with_cluster(self.members, fit, output_column, self.space.columns)

    def cluster_three_ways(
        self,
        k: int = kmeans.DEFAULT_NUM_CLUSTERS,
        eps: float = dbscan.EPS,
        min_samples: int = dbscan.MIN_SAMPLES,
        fit_kmeans: Callable[[Points, int], Split] = kmeans.kmeans,
    ) -> DataFrame:
        """Run the algorithms concurrently; add ``ALGORITHM_COLUMNS`` and ``is_core`` to the members."""
        points = self.points
        # Compute the cached sites before the threads start, so that Ward and DBSCAN share them.
        sites = points.sites
        ward_df, dbscan_df, kmeans_fit = run_concurrently(
            sites.rows.sparkSession,
            lambda: ward.ward_clusters(points, k),
            lambda: dbscan.dbscan(points, eps, min_samples),
            lambda: fit_kmeans(points, k),
        )
        return (
            self.with_kmeans(kmeans_fit, ALGORITHM_COLUMNS["K-Means"])
            .join(ward_df.toDF("id", ALGORITHM_COLUMNS["Hierarchical"]), "id")
            .join(dbscan_df.toDF("id", ALGORITHM_COLUMNS["DBSCAN"], "is_core"), "id")
        )

    def sample_dendrogram(
        self, size: int = 50, k: int = kmeans.DEFAULT_NUM_CLUSTERS
    ) -> DataFrame:
        """Return the Ward dendrogram of a plottable sample, with the cut height for ``k`` clusters."""
        merges = ward.ward_merges(
            Points.of(sample_rows(self.members, size), self.space.columns)
        )
        return (
            ward.number_merges(merges, at_most=size)
            .select("merge_no", "left_id", "right_id", "height", "merged_size")
            .withColumn("cut_height", expr(double(ward.cut_height(merges, k))))
        )

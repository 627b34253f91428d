"""K-Means, Ward and DBSCAN clustering jobs on standardised customer features.

Every job accepts ``features``, plus ``k``, ``eps`` or ``min_samples`` where applicable, so the
values recommended by ``choose_cluster_parameters`` can be passed to any of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patronlens.clustering import dbscan, kmeans, neighbours, tuning, ward
from patronlens.clustering.dbscan import EPS, MIN_SAMPLES, SWEEP_RADII
from patronlens.clustering.kmeans import CLUSTER_COUNTS, DEFAULT_NUM_CLUSTERS
from patronlens.clustering.model import ClusterModel
from patronlens.clustering.study import Study
from patronlens.operators import reports
from patronlens.operators.ingest import parse_customers
from patronlens.operators.rfm import score_rfm
from patronlens.operators.sampling import sample_rows
from patronlens.plans.studies import study_customers
from patronlens.schema import FEATURES
from patronlens.session import run_concurrently
from patronlens.sources.store import write_table
from patronlens.sources.tables import load
from patronlens.sources.workspace import materialize, resolve_output_dir

Features = Sequence[str]


def clustering_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Features = (*FEATURES, "total_spending", "total_purchases"),
    k: int = 4,
    eps: float = 1.4,
    min_samples: int = 8,
    exact_silhouette: bool = True,
) -> DataFrame:
    """Run all three clustering algorithms and write their reports.

    The default features also include total spending and total purchases. See
    ``studies.study_customers``, which accepts any customer table, for the outputs.
    """
    customers = load(spark, data_dir, "customer_profiles")
    output_path = resolve_output_dir(spark, output_dir, "study")
    return study_customers(
        customers, output_path, features, k, eps, min_samples, exact_silhouette
    )


def kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    features: Features = FEATURES,
) -> DataFrame:
    """Assign K-Means clusters using the best of ten initialisations and save the ``model``."""
    study = _load_study(spark, data_dir, features)
    fit = kmeans.kmeans(study.points, k)
    model = ClusterModel.of(study.space, fit)
    model.save(spark, f"{resolve_output_dir(spark, output_dir, 'kmeans')}/model")
    with_distances = kmeans.with_centroid_distance(
        study.with_kmeans(fit), model.centroids, "cluster_no", study.space.columns
    )
    return with_distances.select("id", "cluster_no", "centroid_distance")


def kmeans_sweep(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = CLUSTER_COUNTS,
    features: Features = FEATURES,
) -> DataFrame:
    """Return centroids, inertia and silhouette for each k (default 2 to 10) to help choose k."""
    study = _load_study(spark, data_dir, features)
    fits = kmeans.fit_kmeans_for_each_k(study.points, ks)
    return tuning.kmeans_sweep(study.points, fits, study.space.columns)


def kmeans_cluster_profiles(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    features: Features = FEATURES,
) -> DataFrame:
    """Return each K-Means cluster's size and the unscaled means of sixteen measures."""
    return reports.cluster_profile(
        _assign_kmeans_clusters(spark, data_dir, k, features), "cluster_no"
    )


def cluster_key_means(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    features: Features = FEATURES,
) -> DataFrame:
    """Return bar chart data: mean income, spend, recency and acceptances per K-Means cluster."""
    members = _assign_kmeans_clusters(spark, data_dir, k, features)
    return reports.group_means(members, "cluster_no", reports.KEY_MEASURES)


def kmeans_scatter_points(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    features: Features = FEATURES,
) -> DataFrame:
    """Return income, spend, recency, K-Means cluster and caption for each clustered customer."""
    return reports.scatter_points(
        _assign_kmeans_clusters(spark, data_dir, k, features), "cluster_no"
    )


def kmeans_from_segments(
    spark: SparkSession, data_dir: str, features: Features = FEATURES
) -> DataFrame:
    """Run K-Means initialised from the RFM segment centroids, keeping the segment names."""
    customers = load(spark, data_dir, "customer_profiles")
    study = Study.labelled(customers, score_rfm, features, segment="segment")
    members = materialize(study.members)
    clustered = kmeans.kmeans_from_labels(
        members, "segment", "cluster_name", study.space.columns
    )
    return clustered.select("id", "segment", "cluster_name", "centroid_distance")


def score_export_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Assign the exported customers to existing clusters and write the result to ``scored``.

    If ``model_path`` is not given, the default K-Means model is first fitted on the customer
    table.
    """
    output_path = resolve_output_dir(spark, output_dir, "export-clusters")

    def load_or_fit_model() -> ClusterModel:
        if not model_path:
            kmeans_clusters(spark, data_dir, output_path)
        return ClusterModel.load(spark, model_path or f"{output_path}/model")

    lines = load(spark, data_dir, "export_lines")
    model, export = run_concurrently(
        spark, load_or_fit_model, lambda: materialize(parse_customers(lines))
    )
    return write_table(
        model.score(export).select("id", *model.score_columns), f"{output_path}/scored"
    )


def ward_linkage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Features = FEATURES,
) -> DataFrame:
    """Write the full Ward tree to ``linkage``, which ``ward.cut_tree`` can cut at any k."""
    merges = ward.number_merges(
        ward.ward_merges(_load_study(spark, data_dir, features).points)
    )
    return write_table(
        merges, f"{resolve_output_dir(spark, output_dir, 'ward')}/linkage"
    )


def ward_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    features: Features = FEATURES,
) -> DataFrame:
    """Assign clusters by cutting the Ward tree into ``k`` clusters."""
    return ward.ward_clusters(_load_study(spark, data_dir, features).points, k)


def ward_cluster_sizes(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    features: Features = FEATURES,
) -> DataFrame:
    """Return the size and share of each Ward cluster."""
    return reports.cluster_profile(
        ward_clusters(spark, data_dir, k, features), "cluster_no", ()
    )


def ward_scatter_points(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    features: Features = FEATURES,
) -> DataFrame:
    """Return income, spend, recency, Ward cluster and caption for each clustered customer."""
    study = _load_study(spark, data_dir, features)
    labelled = reports.join_segments(study.members, ward.ward_clusters(study.points, k))
    return reports.scatter_points(labelled, "cluster_no")


def ward_cut_heights(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = CLUSTER_COUNTS,
    features: Features = FEATURES,
) -> DataFrame:
    """Return the Ward tree's cut height and remaining inertia for each k (default 2 to 10)."""
    return ward.cut_heights(
        ward.ward_merges(_load_study(spark, data_dir, features).points), ks
    )


def approx_ward_clusters(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = CLUSTER_COUNTS,
    features: Features = FEATURES,
) -> DataFrame:
    """Approximate nested Ward clusters per k (default 2 to 10) in a few shuffle-free passes."""
    return ward.nested_clusters(_load_study(spark, data_dir, features).points, ks)


def sample_customers(
    spark: SparkSession, data_dir: str, features: Features = FEATURES
) -> DataFrame:
    """Return a deterministic uniform sample of 50 customers with their standardised features."""
    study = _load_study(spark, data_dir, features)
    return sample_rows(study.members.select("id", *study.space.columns))


def ward_sample_dendrogram(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_NUM_CLUSTERS,
    features: Features = FEATURES,
) -> DataFrame:
    """Return the Ward dendrogram of the customer sample, with the cut line for ``k`` clusters."""
    return _load_study(spark, data_dir, features).sample_dendrogram(k=k)


def dbscan_clusters(
    spark: SparkSession,
    data_dir: str,
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
    features: Features = FEATURES,
) -> DataFrame:
    """Assign DBSCAN clusters, labelling noise points as -1."""
    return dbscan.dbscan(
        _load_study(spark, data_dir, features).points, eps, min_samples
    )


def approx_dbscan_clusters(
    spark: SparkSession,
    data_dir: str,
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
    features: Features = FEATURES,
) -> DataFrame:
    """Run approximate DBSCAN with a 10% tolerance on ``eps`` to reduce neighbour searches."""
    return dbscan.dbscan(
        _load_study(spark, data_dir, features).points, eps, min_samples, slack=0.1
    )


def dbscan_distribution(
    spark: SparkSession,
    data_dir: str,
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
    features: Features = FEATURES,
) -> DataFrame:
    """Return the size and share of each DBSCAN cluster, including noise."""
    clustered = dbscan_clusters(spark, data_dir, eps, min_samples, features)
    return reports.cluster_distribution(clustered, "cluster_no")


def cluster_scatter_points(
    spark: SparkSession,
    data_dir: str,
    eps: float = EPS,
    min_samples: int = MIN_SAMPLES,
    features: Features = FEATURES,
) -> DataFrame:
    """Return income, spend, recency, DBSCAN label and caption per customer with all features."""
    study = _load_study(spark, data_dir, features)
    labelled = reports.join_segments(
        study.members, dbscan.dbscan(study.points, eps, min_samples)
    )
    return reports.scatter_points(labelled, "cluster_no", with_noise=True)


def k_distance_curve(
    spark: SparkSession,
    data_dir: str,
    min_samples: int = MIN_SAMPLES,
    features: Features = FEATURES,
) -> DataFrame:
    """Return each customer's distance to the k-th nearest point (default 5) to tune ``eps``."""
    return neighbours.k_distance_curve(
        _load_study(spark, data_dir, features).points, min_samples
    )


def dbscan_eps_sweep(
    spark: SparkSession,
    data_dir: str,
    radii: Sequence[float] = SWEEP_RADII,
    min_samples: int = MIN_SAMPLES,
    features: Features = FEATURES,
) -> DataFrame:
    """Summarise DBSCAN clusters and noise for each ``eps`` value in ``radii``."""
    return dbscan.sweep_radius(
        _load_study(spark, data_dir, features).points, radii, min_samples
    )


def choose_cluster_parameters(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = CLUSTER_COUNTS,
    min_samples: int = MIN_SAMPLES,
    features: Features = FEATURES,
    exact_tree: bool = True,
    outlier_share: float = tuning.OUTLIER_SHARE,
) -> DataFrame:
    """Recommend a cluster count and DBSCAN ``eps``, with supporting metrics from each method."""
    points = _load_study(spark, data_dir, features).points
    return tuning.recommend_parameters(
        points, ks, min_samples, exact_tree, outlier_share
    )


def _load_study(spark: SparkSession, data_dir: str, features: Features) -> Study:
    return Study.of(load(spark, data_dir, "customer_profiles"), features)


def _assign_kmeans_clusters(
    spark: SparkSession, data_dir: str, k: int, features: Features
) -> DataFrame:
    study = _load_study(spark, data_dir, features)
    return study.with_kmeans(kmeans.kmeans(study.points, k))

"""Batch jobs that apply the change feed to the customer table and refresh its labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patronlens.clustering.kmeans import DEFAULT_NUM_CLUSTERS, kmeans
from patronlens.clustering.lloyd import Split
from patronlens.clustering.matching import align_cluster_labels
from patronlens.clustering.model import ClusterModel
from patronlens.clustering.study import Study
from patronlens.operators import segments
from patronlens.schema import CUSTOMER_SCHEMA, FEATURES
from patronlens.session import run_concurrently
from patronlens.sources.customer_table import CustomerTable
from patronlens.sources.store import write_table
from patronlens.sources.tables import load
from patronlens.sources.workspace import materialize, resolve_output_dir


def merge_profile_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the ``customers`` table and return its rows."""
    table = CustomerTable(
        spark, f"{resolve_output_dir(spark, output_dir, 'merge')}/customers"
    )
    table.start_with(load(spark, data_dir, "customer_profiles"))
    table.apply(load(spark, data_dir, "profile_updates"))
    return table.read()


def resegment_after_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the updates, rescore all customers and return those whose segment or tier changed.

    Writes three tables: ``base_labels`` (labels before the updates), ``label_changes`` (the diff)
    and ``labels`` (the base labels with the diff applied).
    """
    job_dir = resolve_output_dir(spark, output_dir, "resegment")

    def compute_labels(customers_df: DataFrame) -> DataFrame:
        return segments.segment_and_tier(customers_df).select(*segments.LABEL_COLUMNS)

    old_labels_df, new_labels_df = run_concurrently(
        spark,
        lambda: write_table(
            compute_labels(load(spark, data_dir, "customer_profiles")),
            f"{job_dir}/base_labels",
        ),
        lambda: compute_labels(
            materialize(merge_profile_updates(spark, data_dir, job_dir))
        ),
    )
    changes_df = write_table(
        segments.label_changes(old_labels_df, new_labels_df), f"{job_dir}/label_changes"
    )
    write_table(
        segments.apply_label_changes(old_labels_df, changes_df), f"{job_dir}/labels"
    )
    return changes_df


def recluster_after_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = DEFAULT_NUM_CLUSTERS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Refit K-Means after merging the updates and return each customer's old and new cluster.

    Cleaning and scaling are refitted too, and the new cluster labels are aligned with the old ones.
    Writes the result to ``cluster_moves`` and saves the new ``model`` with the aligned labels.
    """
    job_dir = resolve_output_dir(spark, output_dir, "recluster")

    def fit_kmeans(customers_df: DataFrame) -> tuple[Study, Split]:
        study = Study.of(customers_df.select(*CUSTOMER_SCHEMA), features)
        return study, kmeans(study.points, k)

    (old_study, old_fit), (new_study, new_fit) = run_concurrently(
        spark,
        lambda: fit_kmeans(load(spark, data_dir, "customer_profiles")),
        lambda: fit_kmeans(
            materialize(merge_profile_updates(spark, data_dir, job_dir))
        ),
    )
    label_mapping, transitions_df = align_cluster_labels(
        old_study.with_kmeans(old_fit), new_study.with_kmeans(new_fit), k
    )
    ClusterModel.of(new_study.space, new_fit, label_mapping[new_fit.numbers]).save(
        spark, f"{job_dir}/model"
    )
    return write_table(transitions_df, f"{job_dir}/cluster_moves")

"""Streaming jobs that process all available input files and then stop.

When rerun with the same ``output_dir``, a job processes only new files and reuses the CLV scale,
segments or model saved by its first run.
"""

from pyspark.sql import DataFrame, SparkSession

from patronlens.clustering.kmeans import kmeans
from patronlens.clustering.model import ClusterModel
from patronlens.clustering.study import Study
from patronlens.operators.clv import ValueScale
from patronlens.operators.rfm import score_rfm
from patronlens.sources.store import list_committed_versions
from patronlens.sources.tables import load, load_stream
from patronlens.sources.workspace import resolve_output_dir
from patronlens.streaming import landing, profiles, totals


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest or quarantine each exported CSV line, and return line counts per file."""
    job_dir = resolve_output_dir(spark, output_dir, "landing")
    return landing.ingest_lines(
        load_stream(spark, data_dir, "export_lines"), job_dir
    ).catch_up()


def stream_profile_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert updates into the customer table, handling late, duplicate and out-of-order events."""
    job_dir = resolve_output_dir(spark, output_dir, "upsert")
    customers_df = load(spark, data_dir, "customer_profiles")
    return profiles.upsert_profiles(
        _load_update_stream(spark, data_dir), customers_df, job_dir
    ).catch_up()


def stream_rfm_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each customer's last purchase date, receipt count and total spend."""
    job_dir = resolve_output_dir(spark, output_dir, "totals")
    return totals.aggregate_customer_totals(
        load_stream(spark, data_dir, "purchase_lines"), job_dir
    ).catch_up()


def stream_monthly_visits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count web visits per customer and month."""
    job_dir = resolve_output_dir(spark, output_dir, "visits")
    return totals.aggregate_monthly_visits(
        load_stream(spark, data_dir, "web_visits"), job_dir
    ).catch_up()


def stream_segment_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate receipt count and revenue by day and RFM segment."""
    job_dir = resolve_output_dir(spark, output_dir, "revenue")
    customers_df = load(spark, data_dir, "customer_profiles")
    purchase_lines_df = load_stream(spark, data_dir, "purchase_lines")
    return totals.aggregate_segment_revenue(
        purchase_lines_df, lambda: score_rfm(customers_df), job_dir
    ).catch_up()


def stream_clv_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the CLV and tier of each update, using the scale fitted on the customer table."""
    job_dir = resolve_output_dir(spark, output_dir, "values")
    scale = _load_or_fit_scale(spark, data_dir, job_dir)
    return profiles.score_clv_updates(
        _load_update_stream(spark, data_dir), scale, job_dir
    ).catch_up()


def stream_tier_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log updates that change a customer's CLV tier, for use as retention triggers."""
    job_dir = resolve_output_dir(spark, output_dir, "tier-changes")
    customers_df = load(spark, data_dir, "customer_profiles")
    scale = _load_or_fit_scale(spark, data_dir, job_dir)
    return profiles.log_tier_changes(
        _load_update_stream(spark, data_dir), customers_df, scale, job_dir
    ).catch_up()


def stream_cluster_assignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each update to a K-Means cluster, using the model fitted on the customer table."""
    job_dir = resolve_output_dir(spark, output_dir, "assignment")
    model = _load_or_fit_model(spark, data_dir, job_dir)
    return profiles.assign_clusters(
        _load_update_stream(spark, data_dir), model, job_dir
    ).catch_up()


def stream_kmeans_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the K-Means centroids and return them with their drift."""
    job_dir = resolve_output_dir(spark, output_dir, "centroids")
    model = _load_or_fit_model(spark, data_dir, job_dir)
    return profiles.update_centroids(
        _load_update_stream(spark, data_dir), model, job_dir
    ).catch_up()


def _load_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stream(spark, data_dir, "profile_updates")


def _load_or_fit_scale(spark: SparkSession, data_dir: str, job_dir: str) -> ValueScale:
    path = f"{job_dir}/scale"
    if not list_committed_versions(spark, path):
        ValueScale.fit(load(spark, data_dir, "customer_profiles")).save(spark, path)
    return ValueScale.load(spark, path)


def _load_or_fit_model(
    spark: SparkSession, data_dir: str, job_dir: str
) -> ClusterModel:
    path = f"{job_dir}/model"
    if not list_committed_versions(spark, path):
        study = Study.of(load(spark, data_dir, "customer_profiles"))
        ClusterModel.of(study.space, kmeans(study.points)).save(spark, path)
    return ClusterModel.load(spark, path)

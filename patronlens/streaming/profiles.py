"""Streaming jobs for profile updates: upserts, scoring, tier changes and centroid updates."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when

from patronlens.clustering.kmeans import with_nearest_centre
from patronlens.clustering.model import ClusterModel
from patronlens.functions.labels import tier_number
from patronlens.operators.clv import ValueScale
from patronlens.operators.ranking import with_lag
from patronlens.schema import to_ddl
from patronlens.sources import store
from patronlens.sources.customer_table import CustomerTable
from patronlens.sources.keyed_table import KeyedTable
from patronlens.sources.tables import create_local_df
from patronlens.sources.workspace import materialize
from patronlens.streaming.job import StreamJob

_TIER_HISTORY_SCHEMA = {
    "update_id": "bigint",
    "id": "bigint",
    "new_tier": "string",
    "batch_id": "bigint",
}


def upsert_profiles(
    updates_df: DataFrame, customers_df: DataFrame, output_dir: str
) -> StreamJob:
    """Upsert updates into a persisted copy of ``customers_df``, handling out-of-order arrival."""
    table = CustomerTable(updates_df.sparkSession, f"{output_dir}/customers")
    table.start_with(customers_df)
    writer = updates_df.writeStream.foreachBatch(
        lambda batch_df, _: table.apply(batch_df)
    )
    return StreamJob(updates_df.sparkSession, writer, output_dir, table.read)


def score_clv_updates(
    updates_df: DataFrame, scale: ValueScale, output_dir: str
) -> StreamJob:
    """Append the lifetime value and tier of each updated record, using a fixed scale."""
    return _append_scores(
        updates_df,
        lambda df: scale.apply(df, cap_risk=True),
        ("clv", "clv_segment"),
        output_dir,
    )


def assign_clusters(
    updates_df: DataFrame, model: ClusterModel, output_dir: str
) -> StreamJob:
    """Append the coordinates and cluster of each updated record, using a fixed model."""
    return _append_scores(updates_df, model.score, model.score_columns, output_dir)


def log_tier_changes(
    updates_df: DataFrame, customers_df: DataFrame, scale: ValueScale, output_dir: str
) -> StreamJob:
    """Log the updates that move a customer ``up`` or ``down`` to another value tier.

    A late update can fall anywhere in a customer's history, so the history is persisted as a table
    rather than held as state in a single task. Each micro-batch reads only the id ranges of its
    updates, and upserts the log entries for each update and its successor.
    """
    spark = updates_df.sparkSession
    history_table = KeyedTable(
        spark,
        f"{output_dir}/history",
        {**_TIER_HISTORY_SCHEMA, "changed_at": "timestamp_ntz"},
        key=("id", "update_id"),
        order=("batch_id",),
    )
    log_table = KeyedTable(
        spark,
        f"{output_dir}/log",
        {**_TIER_HISTORY_SCHEMA, "old_tier": "string"},
        history_table.key,
        history_table.order,
    )
    history_table.start_with(
        scale.apply(customers_df)
        .where("clv_segment IS NOT NULL")
        .selectExpr(
            "id",
            "clv_segment AS new_tier",
            "bigint(NULL) AS update_id",
            "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
            "-1L AS batch_id",
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_expr = f"{batch_id}L AS batch_id"
        upserted_df = history_table.upsert(
            scale.apply(batch_df.where("NOT is_deleted"), cap_risk=True)
            .selectExpr(
                "update_id",
                "id",
                "changed_at",
                "clv_segment AS new_tier",
                batch_id_expr,
            )
            .dropna()
            .distinct()
        )
        affected_df = materialize(history_table.rows_for(upserted_df))
        tier_history_df = affected_df.withColumn("step", struct("new_tier", "batch_id"))
        log_table.upsert(
            with_lag(
                tier_history_df,
                ["changed_at", "update_id"],
                "step",
                "before",
                by=["id"],
            )
            .where(f"{batch_id} IN (batch_id, before.batch_id)")
            .selectExpr(
                "update_id",
                "id",
                "before.new_tier AS old_tier",
                "new_tier",
                batch_id_expr,
            )
        )

    def read_tier_changes() -> DataFrame:
        is_upgrade = tier_number("new_tier") > tier_number("old_tier")
        direction = when(is_upgrade, "up").otherwise("down")
        changes_df = log_table.read().where("old_tier != new_tier")
        return changes_df.select(
            "update_id", "id", "old_tier", "new_tier", direction.alias("direction")
        )

    return StreamJob(
        spark,
        updates_df.writeStream.foreachBatch(process_batch),
        output_dir,
        read_tier_changes,
    )


def update_centroids(
    updates_df: DataFrame,
    model: ClusterModel,
    output_dir: str,
    half_life: float | None = None,
) -> StreamJob:
    """Update the model's centroids incrementally with mini-batch K-Means (Sculley, 2010).

    Each micro-batch moves a centroid to the weighted mean of its current position and its new
    points. Existing weights halve every ``half_life`` records, which defaults to the training set
    size. The result contains each cluster's centroid, weight, cumulative ``updates`` count and
    ``drift`` from the original model.
    """
    spark = updates_df.sparkSession
    path = f"{output_dir}/centroids"
    half_life = half_life or max(sum(model.sizes), 1)
    feature_cols = model.space.columns
    stats_schema = {
        "cluster_no": "int",
        "updates": "bigint",
        "weight": "double",
        "drift": "double",
    }
    schema = to_ddl(
        {**stats_schema, **dict.fromkeys(feature_cols, "double"), "batch_id": "bigint"}
    )

    def save_centroids(
        centroids: np.ndarray,
        weights: np.ndarray,
        update_counts: np.ndarray,
        batch_id: int,
    ) -> None:
        drift = np.linalg.norm(centroids - model.centroids, axis=1)
        rows = (
            (*stats, *centroid, batch_id)
            for *stats, centroid in zip(
                model.numbers, update_counts, weights, drift, centroids
            )
        )
        store.write_table(create_local_df(spark, rows, schema).coalesce(1), path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_pdf = store.read_table(spark, path).toPandas().sort_values("cluster_no")
        centroids = state_pdf[feature_cols].to_numpy(float)
        assigned_df = with_nearest_centre(
            batch_df, centroids, "cluster_no", feature_cols
        )
        cluster_stats = (
            assigned_df.groupBy("cluster_no")
            .agg(F.count("*"), *map(F.sum, feature_cols))
            .collect()
        )
        # Skip a replayed batch only after consuming it, so that its deduplication state is committed.
        if (state_pdf.batch_id >= batch_id).all():
            return
        counts = np.zeros(len(centroids), dtype=np.int64)
        sums = np.zeros_like(centroids)
        for cluster_no, count, *feature_sums in cluster_stats:
            if cluster_no is not None:
                counts[cluster_no], sums[cluster_no] = count, feature_sums
        weights = (
            state_pdf.weight.to_numpy() * 0.5 ** (counts.sum() / half_life) + counts
        )
        new_centroids = (
            centroids
            + (sums - counts[:, None] * centroids) / np.maximum(weights, 1)[:, None]
        )
        save_centroids(
            new_centroids, weights, state_pdf.updates.to_numpy() + counts, batch_id
        )

    if not store.list_committed_versions(spark, path):
        save_centroids(
            model.centroids,
            np.array(model.sizes, float),
            np.zeros(len(model.sizes), int),
            -1,
        )
    points_df = model.space.place(updates_df.where("NOT is_deleted")).select(
        "update_id", *feature_cols
    )
    writer = points_df.dropDuplicates(["update_id"]).writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(
        spark,
        writer,
        output_dir,
        lambda: store.read_table(spark, path).drop("batch_id"),
    )


def _append_scores(
    updates_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    score_cols: Sequence[str],
    output_dir: str,
) -> StreamJob:
    """Score and deduplicate updates, then append them to an exactly-once file sink.

    Scoring runs before deduplication so that only narrow rows are shuffled.
    """
    spark = updates_df.sparkSession
    path = f"{output_dir}/scores"
    scored_df = score_fn(updates_df.where("NOT is_deleted")).select(
        "update_id", "id", *score_cols
    )
    deduplicated_df = scored_df.dropDuplicates(["update_id"])
    writer = deduplicated_df.writeStream.format("parquet").option("path", path)
    return StreamJob(
        spark,
        writer,
        output_dir,
        lambda: spark.read.schema(scored_df.schema).parquet(path),
    )

"""Streaming aggregations of purchases and visits.

Duplicates can arrive arbitrarily late and late rows must not be dropped, so there is no watermark:
all previously seen ids stay in the on-disk state store. That state is keyed by line or visit, and
totals are partially aggregated before the shuffle, so a hot customer key is spread across all
tasks. For per-customer totals, each micro-batch writes only the rows that changed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from patronlens.functions.expressions import aliased_exprs
from patronlens.operators.joins import lookup_join
from patronlens.sources import store
from patronlens.sources.keyed_table import KeyedTable
from patronlens.sources.tables import create_local_df
from patronlens.sources.workspace import materialize
from patronlens.streaming.job import StreamJob

_DAILY_REVENUE_SCHEMA = "purchase_date date, segment string, receipts bigint, amount_cents bigint, batch_id bigint"
_RECEIPT_SCHEMA = {"receipt_id": "bigint", "purchase_date": "date", "segment": "string"}


def aggregate_customer_totals(lines_df: DataFrame, output_dir: str) -> StreamJob:
    """Aggregate each customer's last purchase date, distinct receipt count and spend in cents.

    Structured Streaming does not support distinct counts, so lines and receipts are deduplicated
    together and the receipts are then counted with a regular aggregate.
    """
    facts_df = lines_df.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id",
        "stack(2, false, line_id, date(purchased_at), amount_cents, true, receipt_id, NULL, NULL)"
        " AS (is_receipt, number, day, cents)",
    )
    agg_exprs = aliased_exprs(
        last_purchase_on="max(day)",
        receipts="count_if(is_receipt)",
        amount_cents="coalesce(sum(cents), 0)",
    )
    deduplicated_df = facts_df.dropDuplicates(["customer_id", "is_receipt", "number"])
    return _upsert_totals(
        deduplicated_df.groupBy("customer_id").agg(*agg_exprs),
        ("customer_id",),
        output_dir,
    )


def aggregate_segment_revenue(
    lines_df: DataFrame, build_segments: Callable[[], DataFrame], output_dir: str
) -> StreamJob:
    """Aggregate receipts and revenue by day and segment, using ``Unknown`` for missing segments.

    Each micro-batch is pre-aggregated to one row per customer and receipt, then looks up segments
    for only those customers. Hot keys are detected per batch, so they need not be known in advance.

    Args:
        build_segments: Returns the customers' ``id`` and ``segment``. Called once, on the first start.
    """
    spark = lines_df.sparkSession
    path = f"{output_dir}/daily"
    group_cols = ("purchase_date", "segment")
    segments_schema = {"id": "bigint", "segment": "string"}
    segments_table = KeyedTable(
        spark, f"{output_dir}/segments", segments_schema, ("id",), ("segment",)
    )
    receipts_schema = {**_RECEIPT_SCHEMA, "batch_id": "bigint"}
    receipts_table = KeyedTable(
        spark,
        f"{output_dir}/receipts",
        receipts_schema,
        tuple(_RECEIPT_SCHEMA),
        ("batch_id",),
    )
    if not store.list_committed_versions(spark, path):
        segments_table.start_with(build_segments())
        store.write_table(create_local_df(spark, [], _DAILY_REVENUE_SCHEMA), path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        amount_sum = F.sum("amount_cents").alias("amount_cents")
        baskets_df = materialize(
            batch_df.groupBy("receipt_id", "purchase_date", "id").agg(amount_sum)
        )
        current_totals_df = store.read_table(spark, path)
        # Skip a replayed batch only after consuming it, so that its deduplication state is committed.
        if not current_totals_df.filter(col("batch_id") >= batch_id).isEmpty():
            return
        enriched_df = lookup_join(
            baskets_df, segments_table.rows_for(baskets_df), ["id"]
        )
        receipts_df = materialize(
            enriched_df.fillna({"segment": "Unknown"})
            .groupBy(*_RECEIPT_SCHEMA)
            .agg(amount_sum)
        )
        seen_receipts_df = receipts_table.rows_for(receipts_df).filter(
            col("batch_id") < batch_id
        )
        batch_id_col = lit(batch_id).cast("bigint").alias("batch_id")
        new_receipts_df = receipts_df.join(
            seen_receipts_df, list(_RECEIPT_SCHEMA), "left_anti"
        ).select("*", batch_id_col)
        grouped = (
            current_totals_df.drop("batch_id")
            .union(
                receipts_table.upsert(new_receipts_df).selectExpr(
                    *group_cols, "1L AS receipts", "0L AS amount_cents"
                )
            )
            .union(
                receipts_df.selectExpr(*group_cols, "0L AS receipts", "amount_cents")
            )
            .groupBy(*group_cols)
        )
        store.write_table(
            grouped.agg(F.sum("receipts").alias("receipts"), amount_sum, batch_id_col),
            path,
        )

    projected_df = lines_df.selectExpr(
        "line_id",
        "receipt_id",
        "customer_id AS id",
        "date(purchased_at) AS purchase_date",
        "coalesce(amount_cents, 0) AS amount_cents",
    )
    writer = projected_df.dropDuplicates(["line_id"]).writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(
        spark,
        writer,
        output_dir,
        lambda: store.read_table(spark, path).drop("batch_id"),
    )


def aggregate_monthly_visits(visits_df: DataFrame, output_dir: str) -> StreamJob:
    """Count distinct visits per signed-in customer and calendar month."""
    key_cols = ("customer_id", "month_start")
    signed_in_df = visits_df.filter("customer_id IS NOT NULL").selectExpr(
        "visit_id", "customer_id", "trunc(date(visited_at), 'MONTH') AS month_start"
    )
    counts_df = (
        signed_in_df.dropDuplicates(["visit_id"])
        .groupBy(*key_cols)
        .agg(*aliased_exprs(visits="count(*)"))
    )
    return _upsert_totals(counts_df, key_cols, output_dir)


def _upsert_totals(
    totals_df: DataFrame, key_cols: tuple[str, ...], output_dir: str
) -> StreamJob:
    schema = {**dict(totals_df.dtypes), "batch_id": "bigint"}
    table = KeyedTable(
        totals_df.sparkSession, f"{output_dir}/totals", schema, key_cols, ("batch_id",)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")))

    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(
        totals_df.sparkSession,
        writer,
        output_dir,
        lambda: table.read().drop("batch_id"),
    )

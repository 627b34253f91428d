"""Backfill month-end RFM segments from receipt lines."""

from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame

from patronlens.functions.expressions import aliased_exprs
from patronlens.operators.activity import month_end_rollups, monthly_activity
from patronlens.operators.partitioning import estimate_num_partitions
from patronlens.operators.rfm import score_rfm_by_group
from patronlens.session import run_concurrently
from patronlens.sources.store import (
    list_committed_versions,
    read_partitions,
    write_part_once,
)
from patronlens.sources.tables import collect_summary
from patronlens.sources.workspace import materialize, resolve_output_dir

_MONTH_END_SCHEMA = "month_start date, id bigint, segment string, monetary bigint"


def backfill_segments(receipt_lines: DataFrame, path: str) -> DataFrame:
    """Write each month's segments to a separate partition and return a summary of all months.

    For each month and segment, the summary gives the customer count, the cumulative spend and the
    number of customers who ``entered`` it. Partitions are named by month and cumulative line count,
    so a rerun only recomputes months that are missing or affected by late-arriving lines.
    """
    spark = receipt_lines.sparkSession
    activity_df = materialize(monthly_activity(receipt_lines))
    line_counts = dict(
        sorted(
            collect_summary(activity_df.groupBy("month_start").sum("lines"), "months")
        )
    )
    partitions = {
        f"{month.isoformat()}-lines-{cumulative_count}": month
        for month, cumulative_count in zip(
            line_counts, accumulate(line_counts.values())
        )
    }
    missing_partitions = {
        partition: month
        for partition, month in partitions.items()
        if not list_committed_versions(spark, f"{path}/{partition}")
    }
    if missing_partitions:
        _write_monthly_partitions(activity_df, missing_partitions, path)
    # Customers appear in every month after their first, so lag() returns the previous month.
    previous_segment = "lag(segment) OVER (PARTITION BY id ORDER BY month_start)"
    segments_df = read_partitions(
        spark, path, _MONTH_END_SCHEMA, lambda partition: partition in partitions
    )
    return (
        segments_df.repartition(estimate_num_partitions(segments_df), "id")
        .selectExpr("*", f"NOT segment <=> {previous_segment} AS is_new")
        .groupBy("month_start", "segment")
        .agg(
            *aliased_exprs(
                customers="count(*)",
                monetary_sum="sum(monetary)",
                entered="count_if(is_new)",
            )
        )
    )


def _write_monthly_partitions(
    activity_df: DataFrame, partitions: dict[str, date], path: str
) -> None:
    """Score all months in the same passes, then publish each partition from its staged files."""
    spark = activity_df.sparkSession
    staging_dir = resolve_output_dir(spark, None, "month-ends")
    rollups_df = materialize(month_end_rollups(activity_df, list(partitions.values())))
    scored_df = score_rfm_by_group(rollups_df, "month_start")
    segments_df = scored_df.select("month_start", "id", "segment", "monetary")
    segments_df.write.partitionBy("month_start").parquet(staging_dir)
    staged_df = spark.read.schema(_MONTH_END_SCHEMA).parquet(staging_dir)

    def publish_partition(partition: str, month: date) -> None:
        write_part_once(
            spark,
            path,
            partition,
            lambda: staged_df.filter(staged_df.month_start == month),
        )

    run_concurrently(
        spark, *(partial(publish_partition, *item) for item in partitions.items())
    )

"""Activity log jobs that rebuild scoring inputs and backtest scores against actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.operators import activity, segments
from patronlens.operators.clv import assign_value_tiers
from patronlens.operators.history import backfill_segments
from patronlens.operators.rfm import RFM_COLUMNS, score_rfm
from patronlens.session import run_concurrently
from patronlens.sources.store import write_table
from patronlens.sources.tables import load
from patronlens.sources.workspace import resolve_output_dir


def rollup_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each buyer's recency, spend per category and receipt count per channel."""
    return activity.rollup_purchases(load(spark, data_dir, "purchase_lines"))


def rebuild_customer_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer table from demographics and activity logs; write it to ``customers``."""
    table_names = (
        "customer_profiles",
        "purchase_lines",
        "web_visits",
        "campaign_offers",
        "campaigns",
    )
    rebuilt = activity.rebuild_customers(
        *(load(spark, data_dir, name) for name in table_names)
    )
    return write_table(
        rebuilt, f"{resolve_output_dir(spark, output_dir, 'rebuild')}/customers"
    )


def rfm_from_purchases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute RFM scores and segments directly from purchase lines and write them to ``rfm``."""
    output_path = resolve_output_dir(spark, output_dir, "purchase-rfm")
    return write_table(_score_buyers(spark, data_dir), f"{output_path}/rfm")


def rfm_monthly_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return month-end segment growth and turnover, and write segment membership to ``months``."""
    output_path = resolve_output_dir(spark, output_dir, "history")
    return backfill_segments(
        load(spark, data_dir, "purchase_lines"), f"{output_path}/months"
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions from profile-based to purchase-based RFM segments."""
    before, after = run_concurrently(
        spark,
        lambda: _score_customers(spark, data_dir),
        lambda: _score_buyers(spark, data_dir),
    )
    return segments.segment_migration(before, after)


def clv_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the CLV tiers against their customers' actual subsequent spend."""
    tiered = assign_value_tiers(load(spark, data_dir, "customer_profiles"))
    return activity.backtest_tiers(tiered, load(spark, data_dir, "purchase_lines"))


def campaign_response_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acceptance rate and lift for each campaign and segment."""
    offers = load(spark, data_dir, "campaign_offers")
    campaigns = load(spark, data_dir, "campaigns")
    return activity.response_by_segment(
        _score_customers(spark, data_dir), offers, campaigns
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate count of distinct buyers per segment and month."""
    lines = load(spark, data_dir, "purchase_lines")
    return activity.count_active_customers(_score_customers(spark, data_dir), lines)


def _score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_rfm(load(spark, data_dir, "customer_profiles"))


def _score_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_rfm(rollup_purchases(spark, data_dir), strict=False).select(
        *RFM_COLUMNS
    )

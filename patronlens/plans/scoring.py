"""RFM segmentation and customer lifetime value (CLV) tiering jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from patronlens.functions.expressions import double, aliased_exprs
from patronlens.functions.labels import value_tier
from patronlens.operators import clv, rfm
from patronlens.operators.cleaning import coerce_numeric
from patronlens.operators.quantiles import sketch_percentiles
from patronlens.sources.store import write_table
from patronlens.sources.tables import load
from patronlens.sources.workspace import resolve_output_dir

RANK_ERROR = 0.001
SKETCHED_MEASURES = ("recency", "income", "total_spending", "total_purchases", "clv")
SKETCHED_PERCENTILES = (25, 50, 75, 98, 99)


def rfm_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each customer's RFM scores and segment, and write them to the ``rfm`` table."""
    scored_df = rfm.score_rfm(load(spark, data_dir, "customer_profiles")).select(
        *rfm.RFM_COLUMNS
    )
    return write_table(scored_df, f"{resolve_output_dir(spark, output_dir, 'rfm')}/rfm")


def rfm_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores and segments per market, after trimming and lowercasing market names."""
    customers_df = load(spark, data_dir, "customer_profiles").withColumn(
        "market_key", expr("nullif(lower(trim(market)), '')")
    )
    scored_df = rfm.score_rfm_by_group(customers_df, "market_key")
    return scored_df.select("id", "market_key", *rfm.SCORES, "segment")


def clv_tiering(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each customer's CLV, its components and tier, and write them to the ``clv`` table."""
    tiered_df = clv.assign_value_tiers(
        load(spark, data_dir, "customer_profiles")
    ).select(*clv.CLV_COLUMNS)
    return write_table(tiered_df, f"{resolve_output_dir(spark, output_dir, 'clv')}/clv")


def clv_tier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower and upper CLV bounds of each tier."""
    scale = clv.ValueScale.fit(load(spark, data_dir, "customer_profiles"), strict=False)
    return scale.bounds(spark)


def clv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by ascending CLV."""
    tiered_df = clv.assign_value_tiers(load(spark, data_dir, "customer_profiles"))
    return clv.rank_by_value(tiered_df.select("id", "clv", "clv_segment"))


def clv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer decile's share of total CLV."""
    return clv.value_concentration(
        clv.with_clv(load(spark, data_dir, "customer_profiles"))
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and capping thresholds of key metrics in one pass (0.1% rank error)."""
    metrics_df = clv.with_clv(
        coerce_numeric(load(spark, data_dir, "customer_profiles"))
    )
    return sketch_percentiles(
        metrics_df, SKETCHED_MEASURES, SKETCHED_PERCENTILES, RANK_ERROR
    )


def approx_rfm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score RFM with approximate cut points (0.1% rank error) to save passes on large tables."""
    customers_df = load(spark, data_dir, "customer_profiles")
    return rfm.score_rfm(customers_df, strict=False, rank_error=RANK_ERROR).select(
        *rfm.RFM_COLUMNS
    )


def approx_clv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign CLV tiers using approximate quartiles, and include the quartiles as columns."""
    clv_df = clv.with_clv(load(spark, data_dir, "customer_profiles"))
    quartile_rows = sketch_percentiles(
        clv_df, ["clv"], (25, 50, 75), RANK_ERROR
    ).collect()
    edges = {f"edge_{row.percentile_no}": row.estimate for row in sorted(quartile_rows)}
    return clv_df.select(
        "id",
        "clv",
        value_tier(list(edges.values())).alias("clv_segment"),
        *aliased_exprs(**{name: double(edge) for name, edge in edges.items()}),
    )

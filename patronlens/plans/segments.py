"""Reports, customer lists and plot data for RFM segments and CLV tiers."""

from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, lit

from patronlens.functions.expressions import aliased_exprs
from patronlens.functions.labels import TIERS
from patronlens.operators import cleaning, clv, reports, rfm
from patronlens.operators.ranking import top_n_per_group
from patronlens.operators.sampling import sample_per_group
from patronlens.operators.segments import segment_and_tier
from patronlens.session import run_concurrently
from patronlens.sources.store import publish_parquet
from patronlens.sources.tables import load
from patronlens.sources.workspace import materialize, resolve_output_dir


def rfm_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in each non-empty segment and rank the segments by size."""
    return reports.label_counts(
        rfm.score_rfm(_load_customers(spark, data_dir)), "segment"
    )


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size and the mean, min and max of its recency, frequency and spend."""
    return rfm.segment_summary(rfm.score_rfm(_load_customers(spark, data_dir)))


def rfm_metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean recency, frequency and spend to one row per metric and one column per segment."""
    return rfm.metric_matrix(rfm.score_rfm(_load_customers(spark, data_dir)))


def segment_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segment: str = "At Risk",
) -> DataFrame:
    """Export the customers in one segment as a campaign audience.

    Overwrites ``members/<segment>``, a plain Parquet directory that external tools can read.
    """
    members_df = reports.filter_segment(
        rfm.score_rfm(_load_customers(spark, data_dir)), "segment", segment
    )
    audience_df = members_df.select("id", "market", *rfm.METRICS, "rfm_score")
    # Escape dots as well to prevent path traversal through the segment name.
    dir_name = quote_plus(segment).replace(".", "%2E") or "%"
    job_dir = resolve_output_dir(spark, output_dir, "members")
    return publish_parquet(
        audience_df,
        f"{job_dir}/members/{dir_name}",
        f"{job_dir}/earlier_members/{dir_name}",
    )


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the RFM metrics per segment and for CLV per tier."""
    columns = ("segment", *rfm.METRICS, "clv_segment", "clv")
    labelled_df = materialize(
        segment_and_tier(_load_customers(spark, data_dir)).select(*columns)
    )
    segment_stats_df, tier_stats_df = run_concurrently(
        spark,
        lambda: reports.box_stats(labelled_df, "segment", rfm.METRICS),
        lambda: reports.box_stats(labelled_df, "clv_segment", ["clv"]),
    )
    return segment_stats_df.union(tier_stats_df).withColumnRenamed("segment", "label")


def clv_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per CLV tier. Tier sizes can be uneven when many CLV values are tied."""
    return clv.tier_counts(clv.assign_value_tiers(_load_customers(spark, data_dir)))


def clv_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tier's size, lifetime value, spend, campaign response, recency, purchases and income."""
    return clv.tier_summary(_load_tiers_with_income(spark, data_dir))


def clv_tier_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key metric means per tier, raw and as a percentage of the max, for a radar chart."""
    return clv.tier_index(_load_tiers_with_income(spark, data_dir))


def rfm_clv_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by segment and CLV tier, with one column per tier."""
    labelled_df = segment_and_tier(_load_customers(spark, data_dir))
    return reports.segment_crosstab(labelled_df, "segment", "clv_segment", TIERS)


def rfm_clv_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per (segment, tier) pair, with their share of the segment and of the tier."""
    labelled_df = segment_and_tier(_load_customers(spark, data_dir))
    overlap_df = reports.segment_overlap(labelled_df, "segment", "clv_segment")
    return overlap_df.withColumnRenamed("share_of_clv_segment", "share_of_tier")


def segment_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's metrics, segment and tier for the RFM and CLV scatter plots."""
    labelled_df = segment_and_tier(_load_customers(spark, data_dir))
    return labelled_df.select(
        "id", *rfm.METRICS, "campaign_acceptances", "clv", "segment", "clv_segment"
    )


def segment_plot_sample(
    spark: SparkSession, data_dir: str, size: int = 200
) -> DataFrame:
    """Draw an equal-size sample per segment, with weights, so small segments show up in plots."""
    labelled_df = segment_and_tier(_load_customers(spark, data_dir)).filter(
        "segment IS NOT NULL"
    )
    members_df = labelled_df.select("id", "segment", *rfm.METRICS, "clv", "clv_segment")
    return sample_per_group(members_df, "segment", size)


def top_customers_per_segment(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top ``count`` customers by CLV in each segment, for direct outreach."""
    labelled_df = segment_and_tier(_load_customers(spark, data_dir)).dropna(
        subset=["segment", "clv"]
    )
    top_df = top_n_per_group(
        labelled_df, ["segment"], [desc("clv")], count, "segment_rank"
    )
    return top_df.select("segment", "segment_rank", "id", "clv", "clv_segment")


def enrolment_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tenure, spend, CLV, and Champions and Premium counts by enrolment month."""
    labelled_df = cleaning.with_tenure(
        segment_and_tier(_load_customers(spark, data_dir))
    )
    return labelled_df.groupBy(
        *aliased_exprs(cohort_month="trunc(enrolled_on, 'MONTH')")
    ).agg(
        *aliased_exprs(
            customers="count(*)",
            tenure_days_mean="avg(tenure_days)",
            total_spending_mean="avg(total_spending)",
            clv_mean="avg(clv)",
            champions="count_if(segment = 'Champions')",
            premium="count_if(clv_segment = 'Premium')",
        )
    )


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "customer_profiles")


def _load_tiers_with_income(spark: SparkSession, data_dir: str) -> DataFrame:
    customers_df = cleaning.coerce_numeric(_load_customers(spark, data_dir))
    scale, medians = clv.ValueScale.fit_with_medians(customers_df, ["income"])
    imputed_income = coalesce("income", lit(medians["income"]))
    return scale.apply(customers_df.withColumn("income", imputed_income))

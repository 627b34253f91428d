"""Customer lifetime value (CLV) scoring, quartile tiers and tier reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr

from patronlens.functions import measures
from patronlens.functions.expressions import with_columns_evaluated_once, aliased_exprs
from patronlens.functions.labels import TIERS, value_tier
from patronlens.operators.quantiles import (
    cut_points_literal,
    bucket_index_sql,
    even_fractions,
    order_statistics,
    quantiles,
    require_distinct_edges,
)
from patronlens.operators.ranking import with_row_number
from patronlens.operators.reports import group_means, summarise_by_label
from patronlens.sources.store import read_table, write_table
from patronlens.sources.tables import create_local_df

CLV_COLUMNS = (
    "id",
    "total_spending",
    "campaign_acceptances",
    "recency",
    "churn_risk",
    "campaign_response_rate",
    "clv",
    "clv_segment",
)
INDEXED_MEASURES = (
    "total_spending",
    "campaign_acceptances",
    "total_purchases",
    "income",
)
TIER_STATISTICS = {
    "clv": ("mean", "median", "std", "min", "max"),
    "total_spending": ("mean", "min", "max"),
    **dict.fromkeys(
        ("campaign_acceptances", "recency", "total_purchases", "income"), ("mean",)
    ),
}


def greatest_recency(customers: DataFrame) -> float | None:
    """Return the maximum recency, which corresponds to a churn risk of 1."""
    return customers.agg(expr("double(max(recency))")).first()[0]


def with_clv(customers: DataFrame) -> DataFrame:
    """Add customer totals, ``churn_risk``, ``campaign_response_rate`` and ``clv``."""
    return _with_clv_columns(customers, greatest_recency(customers))


@dataclass(frozen=True)
class ValueScale:
    """Fitted CLV scoring parameters: the maximum recency and the five tier edges."""

    greatest_recency: float | None
    edges: Sequence[float | None]

    @classmethod
    def fit(cls, customers: DataFrame, strict: bool = True) -> "ValueScale":
        """Fit on a customer table. If ``strict``, raise on duplicate or undefined tier edges."""
        return cls.fit_with_medians(customers, (), strict)[0]

    @classmethod
    def fit_with_medians(
        cls, customers: DataFrame, columns: Sequence[str], strict: bool = True
    ) -> tuple["ValueScale", dict[str, float | None]]:
        """Fit the scale and compute the medians of numeric ``columns`` in the same passes."""
        max_recency = greatest_recency(customers)
        fractions = [*even_fractions(len(TIERS)), Fraction(1, 2)]
        quantile_values = quantiles(
            _with_clv_columns(customers, max_recency), ["clv", *columns], fractions
        )
        edges = quantile_values["clv"][:-1]
        if strict:
            require_distinct_edges(edges, "lifetime value")
            if None in edges and not customers.isEmpty():
                raise ValueError(
                    "No customer has a lifetime value: no recency is known, or the greatest is 0."
                )
        return cls(max_recency, edges), {
            name: quantile_values[name][-1] for name in columns
        }

    def apply(self, customers: DataFrame, cap_risk: bool = False) -> DataFrame:
        """Add the :func:`with_clv` columns and the ``clv_segment`` tier. Supports streaming input.

        Set ``cap_risk`` for new records, whose recency may exceed the fitted maximum.
        """
        clv_df = _with_clv_columns(customers, self.greatest_recency, cap_risk)
        return with_columns_evaluated_once(
            clv_df, clv_segment=value_tier(self.edges[1:-1])
        )

    def bounds(self, spark: SparkSession) -> DataFrame:
        """Return each tier's lower and upper edge. Duplicate edges collapse, leaving fewer tiers."""
        edges = sorted({edge for edge in self.edges if edge is not None})
        rows = (
            (tier_no, *edge_pair)
            for tier_no, edge_pair in enumerate(pairwise(edges), 1)
        )
        return create_local_df(
            spark, rows, "tier_no int, lower_edge double, upper_edge double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scale for later scoring."""
        schema = "greatest_recency double, edges array<double>"
        write_table(
            create_local_df(spark, [(self.greatest_recency, self.edges)], schema), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ValueScale":
        """Load a saved scale."""
        return cls(*read_table(spark, path).first())


def assign_value_tiers(customers: DataFrame) -> DataFrame:
    """Add each customer's CLV and tier, using a scale fitted on the same table."""
    return ValueScale.fit(customers).apply(customers)


def tier_counts(tiered_df: DataFrame) -> DataFrame:
    """Count the customers in each of the four tiers, including empty tiers."""
    return _fill_missing_tiers(summarise_by_label(tiered_df, "clv_segment", {}))


def tier_summary(tiered_df: DataFrame) -> DataFrame:
    """Compute ``TIER_STATISTICS`` per tier, rounded to two decimals. Income must be numeric."""
    return _fill_missing_tiers(
        summarise_by_label(tiered_df, "clv_segment", TIER_STATISTICS)
    )


def tier_index(tiered_df: DataFrame) -> DataFrame:
    """Compute per-tier means, plus ``INDEXED_MEASURES`` as a percentage of the highest tier mean."""
    index_exprs = {
        f"{name}_index": f"100 * try_divide({name}_mean, max({name}_mean) OVER ())"
        for name in INDEXED_MEASURES
    }
    means_df = group_means(
        tiered_df, "clv_segment", ("clv", "recency", *INDEXED_MEASURES)
    )
    return means_df.drop("customers").select("*", *aliased_exprs(**index_exprs))


def rank_by_value(clv_df: DataFrame) -> DataFrame:
    """Add a 1-based ``clv_rank`` by ascending CLV, with nulls last and ties broken by lower id."""
    return with_row_number(clv_df, [asc_nulls_last("clv"), col("id")], "clv_rank")


def value_concentration(clv_df: DataFrame, num_buckets: int = 10) -> DataFrame:
    """Compute the share of total CLV per customer bucket (deciles by default), ranked from the top."""

    def get_bucket_end_positions(count: int) -> list[int]:
        cumulative_sizes = (
            count * bucket // num_buckets for bucket in range(1, num_buckets + 1)
        )
        return [size - 1 for size in cumulative_sizes if size]

    series_df = clv_df.filter("clv IS NOT NULL").selectExpr(
        "clv", "'clv' AS series", "-clv AS value", "id AS tie"
    )
    clv_stats = order_statistics(
        series_df, lambda _, stats: get_bucket_end_positions(stats.count)
    )["clv"]
    cuts = [
        clv_stats.cuts[position]
        for position in get_bucket_end_positions(clv_stats.count)
    ]
    # With fewer customers than buckets, the leading buckets are empty and have no cut point.
    decile = f"{num_buckets + 1 - len(cuts)} + {bucket_index_sql('cuts', max(len(cuts), 1), 'value', 'tie')}"
    agg_exprs = {f"clv_{func}": f"{func}(clv)" for func in ("sum", "min", "max")}
    total = "sum(clv_sum) OVER ()"
    return (
        series_df.withColumn("cuts", cut_points_literal(cuts, "double"))
        .groupBy(*aliased_exprs(decile=decile))
        .agg(*aliased_exprs(customers="count(*)", **agg_exprs))
        .selectExpr(
            "*",
            f"try_divide(clv_sum, {total}) AS clv_share",
            f"try_divide(sum(clv_sum) OVER (ORDER BY decile), {total}) AS cumulative_share",
        )
    )


def _with_clv_columns(
    customers: DataFrame, max_recency: float | None, cap_risk: bool = False
) -> DataFrame:
    factors = {
        "churn_risk": measures.churn_risk(max_recency, cap_risk),
        "campaign_response_rate": measures.campaign_response_rate(),
    }
    return (
        customers.withColumns(measures.customer_totals())
        .withColumns(factors)
        .withColumn("clv", measures.lifetime_value())
    )


def _fill_missing_tiers(report_df: DataFrame) -> DataFrame:
    tier_rows = ((tier, tier_no) for tier_no, tier in enumerate(TIERS, 1))
    tiers_df = create_local_df(
        report_df.sparkSession, tier_rows, "clv_segment string, tier_no int"
    )
    return tiers_df.join(report_df, "clv_segment", "left").fillna(0, "customers")

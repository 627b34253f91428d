"""Derived per-customer metrics: totals, spend shares, engagement and lifetime value."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr, lit

from patronlens.functions.expressions import double, quote_identifier
from patronlens.schema import CAMPAIGN_COLUMNS, CHANNEL_COLUMNS, SPEND_COLUMNS

SPEND_SHARE_COLUMNS = {
    "meat_share": "mntmeatproducts",
    "wine_share": "mntwines",
    "fruit_share": "mntfruits",
}


def row_total(columns: Sequence[str]) -> Column:
    """Sum the given columns row-wise, treating nulls as 0."""
    return expr(
        " + ".join(f"coalesce({quote_identifier(name)}, 0L)" for name in columns)
    )


def customer_totals() -> dict[str, Column]:
    """Return expressions for total spend, total purchases and accepted campaigns."""
    return {
        "total_spending": row_total(SPEND_COLUMNS),
        "total_purchases": row_total(CHANNEL_COLUMNS),
        "campaign_acceptances": row_total(CAMPAIGN_COLUMNS),
    }


def total_children() -> Column:
    """Return the number of children and teenagers at home; null if either count is null."""
    return expr("bigint(kidhome) + teenhome")


def age(year: int | None) -> Column:
    """Return the age that the customer reaches in ``year``."""
    return lit(year).cast("bigint") - col("year_birth")


def tenure_days(as_of: date | None) -> Column:
    """Return the number of days from ``enrolled_on`` to ``as_of``."""
    return datediff(lit(as_of and as_of.isoformat()).cast("date"), "enrolled_on")


def engagement_score(divisor: float | None) -> Column:
    """Normalize purchases plus web visits by ``divisor``, the sum of their maximum values."""
    return expr(f"try_divide(total_purchases + numwebvisitsmonth, {double(divisor)})")


def purchase_diversity(channels: Sequence[str] = CHANNEL_COLUMNS) -> Column:
    """Count the channels in which the customer made a purchase."""
    return expr(
        " + ".join(f"IF({quote_identifier(name)} > 0, 1, 0)" for name in channels)
    )


def spend_shares(
    share_columns: Mapping[str, str] = SPEND_SHARE_COLUMNS,
) -> dict[str, Column]:
    """Return each category's spend as a fraction of ``total_spending``; null if the total is 0."""
    return {
        share_col: expr(f"try_divide({quote_identifier(spend_col)}, total_spending)")
        for share_col, spend_col in share_columns.items()
    }


def churn_risk(max_recency: float | None, capped: bool = False) -> Column:
    """Normalize recency by ``max_recency``; ``capped`` clips the result at 1 for new records."""
    risk_sql = f"try_divide(recency, {double(max_recency)})"
    return expr(f"IF({risk_sql} > 1, 1D, {risk_sql})" if capped else risk_sql)


def campaign_response_rate(num_campaigns: int = len(CAMPAIGN_COLUMNS)) -> Column:
    """Return the fraction of campaigns that the customer accepted."""
    return expr(f"campaign_acceptances / {double(num_campaigns)}")


def lifetime_value() -> Column:
    """Spend, raised by campaign response and discounted by churn risk."""
    # Adding zero normalizes the -0.0 produced by a fully discounted refund to 0.0.
    return expr("total_spending * (1 + campaign_response_rate) * (1 - churn_risk) + 0D")

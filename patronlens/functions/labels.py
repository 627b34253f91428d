"""Label expressions: RFM segments, value tiers, cluster names and plot hover text."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, concat, expr, get, lit

from patronlens.functions.expressions import typed_literal, double, quote_identifier

NOISE_LABEL = -1


class SegmentRule(NamedTuple):
    """A segment and the inclusive score ranges that qualify for it."""

    name: str
    recency: tuple[int, int] = (1, 5)
    frequency: tuple[int, int] = (1, 5)
    monetary: tuple[int, int] = (1, 5)

    def fits(self, *scores: int) -> bool:
        """Return whether the recency, frequency and monetary scores are all within range."""
        ranges = (self.recency, self.frequency, self.monetary)
        return all(low <= score <= high for score, (low, high) in zip(scores, ranges))


# The RFM segments and their score ranges. The first matching rule takes precedence.
SEGMENT_RULES = (
    SegmentRule("Champions", recency=(4, 5), frequency=(4, 5), monetary=(4, 5)),
    SegmentRule("Loyal Customers", recency=(3, 5), frequency=(3, 5), monetary=(3, 5)),
    SegmentRule(
        "Potential Loyalists", recency=(4, 5), frequency=(1, 2), monetary=(3, 5)
    ),
    SegmentRule("Recent Customers", recency=(4, 5), frequency=(1, 1)),
    SegmentRule("At Risk", recency=(1, 2), frequency=(4, 5), monetary=(4, 5)),
    SegmentRule("Cant Lose Them", recency=(1, 2), frequency=(3, 5)),
    SegmentRule("Lost", recency=(1, 2), frequency=(1, 2), monetary=(1, 2)),
    SegmentRule("Hibernating"),
)
SEGMENTS = tuple(rule.name for rule in SEGMENT_RULES)

# The lifetime value tiers, in ascending order.
TIERS = ("Low Value", "Medium Value", "High Value", "Premium")


def _get_name_at(names: Sequence[str], index: Column) -> Column:
    return get(typed_literal(list(names), "array<string>"), index)


def rfm_score() -> Column:
    """Combine the recency, frequency and monetary scores into a three-digit number."""
    return expr("100 * r_score + 10 * f_score + m_score")


def rfm_segment(rules: Sequence[SegmentRule] = SEGMENT_RULES) -> Column:
    """Return the first matching segment from a 125-entry lookup; null if any score is null."""
    rule_lookup = [
        next((index for index, rule in enumerate(rules) if rule.fits(*scores)), None)
        for scores in product(range(1, 6), repeat=3)
    ]
    lookup_index = expr("25 * (r_score - 1) + 5 * (f_score - 1) + m_score - 1")
    return _get_name_at(
        [rule.name for rule in rules],
        get(typed_literal(rule_lookup, "array<int>"), lookup_index),
    )


def value_tier(
    inner_edges: Sequence[float | None], tiers: Sequence[str] = TIERS
) -> Column:
    """Bucket ``clv`` into tiers. A value equal to a bin edge falls in the lower tier."""
    tier_index_sql = " + ".join(f"int(clv > {double(edge)})" for edge in inner_edges)
    return _get_name_at(tiers, expr(tier_index_sql))


def tier_number(col_name: str, tiers: Sequence[str] = TIERS) -> Column:
    """Return the rank of a tier name, starting at 1 for the lowest tier."""
    return array_position(
        typed_literal(list(tiers), "array<string>"), col(col_name)
    ).cast("int")


def cluster_name(col_name: str) -> Column:
    """Format a cluster number as ``Noise`` or ``Cluster <number>``."""
    return expr(
        f"IF({quote_identifier(col_name)} = {NOISE_LABEL}, 'Noise', concat('Cluster ', {quote_identifier(col_name)}))"
    )


def scatter_hover_text(cluster_col: str, with_noise: bool) -> Column:
    """Build a customer's scatter plot hover text, with the cluster number from ``cluster_col``."""
    metrics_text = expr(
        "concat('Income: $', format_number(rint(income) + 0D, 0),"
        " '<br>Spending: $', format_number(total_spending, 0),"
        " '<br>Recency: ', recency, ' days<br>')"
    )
    if with_noise:
        return concat(metrics_text, lit("Label: "), cluster_name(cluster_col))
    return concat(metrics_text, lit("Cluster: "), col(cluster_col))

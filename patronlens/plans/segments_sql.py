"""DuckDB SQL equivalents of the ``segments`` jobs."""

from patronlens.functions.labels import SEGMENTS, TIERS
from patronlens.plans.preparation_sql import PREPARE_CUSTOMERS
from patronlens.plans.scoring_sql import CLV_TIERING, RFM_SCORING

_METRICS = ["recency", "frequency", "monetary"]
_INDEXED_MEASURES = (
    "total_spending",
    "campaign_acceptances",
    "total_purchases",
    "income",
)


def _round_to_cents_sql(expression: str) -> str:
    return f"round_even({expression} * 100, 0) / 100"


def _to_snake_case(label: str) -> str:
    return label.lower().replace(" ", "_")


LABELLED_CUSTOMERS = f"""
SELECT * FROM ({RFM_SCORING})
JOIN (SELECT id, clv, clv_segment FROM ({CLV_TIERING})) USING (id)
JOIN ({PREPARE_CUSTOMERS}) USING (id)"""

_METRIC_VALUES = f"""
SELECT segment, unnest({_METRICS}) AS metric, unnest([recency, frequency, monetary]) AS value
FROM ({RFM_SCORING})"""

RFM_SEGMENT_COUNTS = f"""
SELECT segment, count(*) AS customers,
    (row_number() OVER (ORDER BY count(*) DESC, segment))::INT AS size_rank
FROM ({RFM_SCORING}) WHERE segment IS NOT NULL GROUP BY segment"""

_METRIC_AGGREGATES = ", ".join(
    f"{_round_to_cents_sql(f'avg({name})')} AS {name}_mean, min({name}) AS {name}_min, max({name}) AS {name}_max"
    for name in _METRICS
)
RFM_SEGMENT_SUMMARY = f"""
SELECT segment, count(*) AS customers, {_METRIC_AGGREGATES}
FROM ({RFM_SCORING}) WHERE segment IS NOT NULL GROUP BY segment"""

RFM_METRIC_MATRIX = f"""
SELECT metric, {", ".join(f"avg(value) FILTER (segment = '{s}') AS {_to_snake_case(s)}" for s in SEGMENTS)}
FROM ({_METRIC_VALUES}) GROUP BY metric"""

SEGMENT_MEMBERS = f"""
SELECT id, market, recency, frequency, monetary, rfm_score
FROM ({RFM_SCORING}) JOIN (SELECT id, market FROM customer_profiles) USING (id)
WHERE segment = 'At Risk'"""

SEGMENT_BOX_STATS = f"""
WITH members(label, metric, value) AS (
    {_METRIC_VALUES} UNION ALL SELECT clv_segment, 'clv', clv FROM ({CLV_TIERING})),
boxes AS (
    SELECT label, metric, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
        quantile_cont(value, 0.75) AS p75
    FROM members GROUP BY ALL)
SELECT label, metric, count(*) AS customers, p25, p50, p75,
    min(value) FILTER (inside) AS lower_whisker, max(value) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, value BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AS inside
    FROM members JOIN boxes USING (label, metric))
GROUP BY ALL"""

CLV_TIER_SUMMARY = f"""
SELECT clv_segment, tier_no, count(id) AS customers,
    {_round_to_cents_sql("avg(clv)")} AS clv_mean, {_round_to_cents_sql("median(clv)")} AS clv_median,
    {_round_to_cents_sql("stddev_samp(clv)")} AS clv_std,
    {_round_to_cents_sql("min(clv)")} AS clv_min, {_round_to_cents_sql("max(clv)")} AS clv_max,
    {_round_to_cents_sql("avg(total_spending)")} AS total_spending_mean,
    min(total_spending) AS total_spending_min, max(total_spending) AS total_spending_max,
    {_round_to_cents_sql("avg(campaign_acceptances)")} AS campaign_acceptances_mean,
    {_round_to_cents_sql("avg(recency)")} AS recency_mean,
    {_round_to_cents_sql("avg(total_purchases)")} AS total_purchases_mean,
    {_round_to_cents_sql("avg(income)")} AS income_mean
FROM (SELECT unnest({list(TIERS)}) AS clv_segment, unnest([1, 2, 3, 4]) AS tier_no)
LEFT JOIN ({LABELLED_CUSTOMERS}) USING (clv_segment) GROUP BY ALL"""

CLV_TIER_COUNTS = f"SELECT clv_segment, tier_no, customers FROM ({CLV_TIER_SUMMARY})"

CLV_TIER_INDEX = f"""
SELECT clv_segment, {", ".join(f"avg({m}) AS {m}_mean" for m in ("clv", "recency", *_INDEXED_MEASURES))},
    {", ".join(f"100 * avg({m}) / nullif(max(avg({m})) OVER (), 0) AS {m}_index" for m in _INDEXED_MEASURES)}
FROM ({LABELLED_CUSTOMERS}) WHERE clv_segment IS NOT NULL GROUP BY clv_segment"""

RFM_CLV_CROSSTAB = f"""
SELECT segment, {", ".join(f"count(*) FILTER (clv_segment = '{t}') AS {_to_snake_case(t)}" for t in TIERS)}
FROM ({LABELLED_CUSTOMERS}) WHERE segment IS NOT NULL AND clv_segment IS NOT NULL GROUP BY segment"""

RFM_CLV_OVERLAP = f"""
SELECT segment, clv_segment, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share_of_segment,
    count(*) / sum(count(*)) OVER (PARTITION BY clv_segment) AS share_of_tier
FROM ({LABELLED_CUSTOMERS}) WHERE segment IS NOT NULL AND clv_segment IS NOT NULL
GROUP BY segment, clv_segment"""

SEGMENT_SCATTER_POINTS = f"""
SELECT id, recency, frequency, monetary, campaign_acceptances, clv, segment, clv_segment
FROM ({LABELLED_CUSTOMERS})"""

TOP_CUSTOMERS_PER_SEGMENT = f"""
SELECT segment,
    (row_number() OVER (PARTITION BY segment ORDER BY clv DESC, id))::INT AS segment_rank,
    id, clv, clv_segment
FROM ({LABELLED_CUSTOMERS}) WHERE segment IS NOT NULL AND clv IS NOT NULL QUALIFY segment_rank <= 100"""

ENROLMENT_COHORTS = f"""
SELECT date_trunc('month', enrolled_on)::DATE AS cohort_month, count(*) AS customers,
    avg(tenure_days) AS tenure_days_mean, avg(total_spending) AS total_spending_mean,
    avg(clv) AS clv_mean, count(*) FILTER (segment = 'Champions') AS champions,
    count(*) FILTER (clv_segment = 'Premium') AS premium
FROM ({LABELLED_CUSTOMERS}) GROUP BY ALL"""

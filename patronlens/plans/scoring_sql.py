"""DuckDB SQL equivalents of the ``scoring`` jobs."""

from patronlens.plans.preparation_sql import ACCEPTANCES, PURCHASES, SPENDING

CLV_TIER_EXPR = """(['Low Value', 'Medium Value', 'High Value', 'Premium'])[
    1 + (edges[1] < clv)::INT + (edges[2] < clv)::INT + (edges[3] < clv)::INT]"""
RFM_COLUMNS = (
    "id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, segment"
)


def rfm_scores_sql(relation: str, partition_by: str = "1") -> str:
    """Build a query that adds RFM metrics, scores and segment, ranking within each partition."""

    def rank_score_sql(metric: str) -> str:
        rank = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {metric}, id)"
        return f"greatest(1, ceil(5 * ({rank} - 1) / greatest(count(*) OVER peers - 1, 1)))::INT"

    return f"""
    SELECT *, 100 * r_score + 10 * f_score + m_score AS rfm_score, CASE
        WHEN r_score IS NULL THEN NULL
        WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
        WHEN least(r_score, f_score, m_score) >= 3 THEN 'Loyal Customers'
        WHEN r_score >= 4 AND f_score <= 2 AND m_score >= 3 THEN 'Potential Loyalists'
        WHEN r_score >= 4 AND f_score = 1 THEN 'Recent Customers'
        WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'At Risk'
        WHEN r_score <= 2 AND f_score >= 3 THEN 'Cant Lose Them'
        WHEN greatest(r_score, f_score, m_score) <= 2 THEN 'Lost'
        ELSE 'Hibernating' END AS segment
    FROM (
        SELECT *, 5 {"".join(f" - (fifths[{n}] < recency)::INT" for n in range(1, 5))} AS r_score
        FROM (
            SELECT *, {PURCHASES} AS frequency, {SPENDING} AS monetary,
                quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) OVER peers AS fifths,
                {rank_score_sql(PURCHASES)} AS f_score, {rank_score_sql(SPENDING)} AS m_score
            FROM {relation} WINDOW peers AS (PARTITION BY {partition_by})))"""


def clv_tiers_sql(relation: str) -> str:
    """Build a query that computes the CLV columns and tier for each customer in ``relation``."""
    return f"""
    SELECT * EXCLUDE (edges), {CLV_TIER_EXPR} AS clv_segment FROM (
        SELECT *, quantile_cont(clv, [0.25, 0.5, 0.75]) OVER () AS edges FROM (
            SELECT id, {SPENDING} AS total_spending, {ACCEPTANCES} AS campaign_acceptances, recency,
                recency / nullif(max(recency) OVER (), 0) AS churn_risk,
                campaign_acceptances / 5 AS campaign_response_rate,
                total_spending * (1 + campaign_response_rate) * (1 - churn_risk) AS clv
            FROM {relation}))"""


RFM_SCORING = f"SELECT {RFM_COLUMNS} FROM ({rfm_scores_sql('customer_profiles')})"

_CUSTOMERS_WITH_MARKET_KEY = "(SELECT *, nullif(lower(trim(market, ' ')), '') AS market_key FROM customer_profiles)"
RFM_BY_MARKET = f"""
SELECT id, market_key, r_score, f_score, m_score, segment
FROM ({rfm_scores_sql(_CUSTOMERS_WITH_MARKET_KEY, "market_key")})"""

CLV_TIERING = clv_tiers_sql("customer_profiles")

CLV_TIER_BOUNDS = f"""
SELECT (row_number() OVER by_edge)::INT AS tier_no, edge AS lower_edge,
    lead(edge) OVER by_edge AS upper_edge
FROM (SELECT DISTINCT unnest(quantile_cont(clv, [0, 0.25, 0.5, 0.75, 1])) AS edge
    FROM ({CLV_TIERING}))
WINDOW by_edge AS (ORDER BY edge) QUALIFY upper_edge IS NOT NULL"""

CLV_RANKING = f"""
SELECT id, clv, clv_segment, row_number() OVER (ORDER BY clv NULLS LAST, id) AS clv_rank
FROM ({CLV_TIERING})"""

CLV_CONCENTRATION = f"""
SELECT decile, count(*) AS customers, sum(clv) AS clv_sum, min(clv) AS clv_min, max(clv) AS clv_max,
    sum(clv) / nullif(sum(sum(clv)) OVER (), 0) AS clv_share,
    sum(sum(clv)) OVER (ORDER BY decile) / nullif(sum(sum(clv)) OVER (), 0) AS cumulative_share
FROM (
    SELECT clv,
        ceil(10 * row_number() OVER (ORDER BY clv DESC, id) / count(*) OVER ())::INT AS decile
    FROM ({CLV_TIERING}) WHERE clv IS NOT NULL)
GROUP BY decile"""

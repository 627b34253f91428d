"""DuckDB SQL equivalents of the ``purchases`` jobs."""

from patronlens.plans.scoring_sql import (
    CLV_TIERING,
    RFM_COLUMNS,
    RFM_SCORING,
    rfm_scores_sql,
)
from patronlens.schema import (
    CHANNEL_COLUMNS,
    DEMOGRAPHICS_SCHEMA,
    PURCHASES_BY_CHANNEL,
    SPEND_BY_CATEGORY,
    SPEND_COLUMNS,
)

_PURCHASE_LINES = """
SELECT DISTINCT *, customer_id AS id, purchased_at::DATE AS day,
    date_trunc('month', purchased_at)::DATE AS month
FROM purchase_lines WHERE customer_id IS NOT NULL"""

_PURCHASE_TOTALS = ", ".join(
    [
        f"floor(coalesce(sum(amount_cents) FILTER (lower(trim(category, ' ')) = '{category}'), 0)"
        f" / 100)::BIGINT AS {name}"
        for category, name in SPEND_BY_CATEGORY.items()
    ]
    + [
        f"count(DISTINCT receipt_id) FILTER (lower(trim(channel, ' ')) = '{channel}') AS {name}"
        for channel, name in PURCHASES_BY_CHANNEL.items()
    ]
)
ROLLUP_PURCHASES = f"""
SELECT id, max(max(day)) OVER () - max(day) AS recency, {_PURCHASE_TOTALS} FROM ({_PURCHASE_LINES}) GROUP BY id"""

_CAMPAIGN_FLAGS = ", ".join(
    f"(EXISTS (FROM accepted WHERE customer_id = id AND campaign_no = {campaign_no}))::BIGINT"
    f" AS acceptedcmp{campaign_no}"
    for campaign_no in range(1, 6)
)
REBUILD_CUSTOMER_TABLE = f"""
WITH accepted AS (
    FROM campaign_offers JOIN campaigns USING (campaign_id) WHERE accepted_at IS NOT NULL),
recent AS (FROM web_visits QUALIFY max(visited_at::DATE) OVER () - visited_at::DATE < 30)
SELECT {", ".join(DEMOGRAPHICS_SCHEMA)}, recency,
    {", ".join(f"coalesce({name}, 0) AS {name}" for name in (*SPEND_COLUMNS, *CHANNEL_COLUMNS))},
    (SELECT count(DISTINCT visit_id) FROM recent WHERE customer_id = id) AS numwebvisitsmonth,
    {_CAMPAIGN_FLAGS}
FROM (SELECT {", ".join(DEMOGRAPHICS_SCHEMA)} FROM customer_profiles)
LEFT JOIN ({ROLLUP_PURCHASES}) USING (id)"""

RFM_FROM_PURCHASES = (
    f"SELECT {RFM_COLUMNS} FROM ({rfm_scores_sql(f'({ROLLUP_PURCHASES})')})"
)

_MONTH_END_SNAPSHOTS = f"""(
SELECT month_start, id, max(max(day)) OVER (PARTITION BY month_start) - max(day) AS recency,
    {_PURCHASE_TOTALS}
FROM ({_PURCHASE_LINES}) JOIN (SELECT DISTINCT month AS month_start FROM ({_PURCHASE_LINES})) ON month <= month_start
GROUP BY month_start, id)"""
RFM_MONTHLY_HISTORY = f"""
SELECT month_start, segment, count(*) AS customers, sum(monetary)::BIGINT AS monetary_sum,
    count(*) FILTER (segment IS DISTINCT FROM earlier) AS entered
FROM (
    SELECT *, lag(segment) OVER (PARTITION BY id ORDER BY month_start) AS earlier
    FROM ({rfm_scores_sql(_MONTH_END_SNAPSHOTS, "month_start")}))
GROUP BY ALL"""

SEGMENT_MIGRATION = f"""
SELECT from_segment, to_segment, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share_of_origin
FROM (
    SELECT if(old.id IS NULL, 'New', coalesce(old.segment, 'Unscored')) AS from_segment,
        coalesce(new.segment, 'Inactive') AS to_segment
    FROM ({RFM_SCORING}) AS old FULL JOIN ({RFM_FROM_PURCHASES}) AS new USING (id))
GROUP BY from_segment, to_segment"""

CLV_BACKTEST = f"""
SELECT clv_segment, count(*) AS customers, count(revenue) AS buyers, avg(clv) AS clv_mean,
    sum(coalesce(revenue, 0))::BIGINT AS revenue_cents,
    median(coalesce(revenue, 0)) AS revenue_median_cents,
    sum(coalesce(revenue, 0)) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share
FROM ({CLV_TIERING})
LEFT JOIN (SELECT id, sum(coalesce(amount_cents, 0)) AS revenue FROM ({_PURCHASE_LINES}) GROUP BY id)
    USING (id)
WHERE clv_segment IS NOT NULL GROUP BY clv_segment"""

CAMPAIGN_RESPONSE_BY_SEGMENT = f"""
SELECT *, accepted / offered AS response_rate,
    response_rate / nullif(sum(accepted) OVER whole / sum(offered) OVER whole, 0) AS lift
FROM (
    SELECT campaign_id, segment, campaign_name, count(DISTINCT id) AS offered,
        count(DISTINCT id) FILTER (accepted_at IS NOT NULL) AS accepted
    FROM campaign_offers JOIN campaigns USING (campaign_id) JOIN ({RFM_SCORING}) ON id = customer_id
    WHERE segment IS NOT NULL GROUP BY ALL)
WINDOW whole AS (PARTITION BY campaign_id)"""

APPROX_ACTIVE_CUSTOMERS = f"""
SELECT month AS month_start, coalesce(segment, 'Unknown') AS segment,
    count(DISTINCT id) AS active_customers
FROM ({_PURCHASE_LINES}) LEFT JOIN ({RFM_SCORING}) USING (id) GROUP BY ALL"""

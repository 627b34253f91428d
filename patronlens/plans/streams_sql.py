"""DuckDB SQL batch queries that reproduce the final output of the ``streams`` jobs."""

from patronlens.functions.labels import TIERS
from patronlens.operators.ingest import STATUSES
from patronlens.plans.exports_sql import VALIDATED_LINES
from patronlens.plans.preparation_sql import ACCEPTANCES, SPENDING
from patronlens.plans.scoring_sql import CLV_TIERING, RFM_SCORING, CLV_TIER_EXPR
from patronlens.plans.updates_sql import MERGE_PROFILE_UPDATES

STREAM_CSV_INGEST = f"""
SELECT file_name, count(*) AS line_count,
    {", ".join(f"count(*) FILTER (status = '{status}') AS {status}" for status in STATUSES)}
FROM ({VALIDATED_LINES}) GROUP BY file_name"""

STREAM_PROFILE_UPSERT = MERGE_PROFILE_UPDATES

_RECEIPT_TOTALS = """count(DISTINCT receipt_id) AS receipts,
    coalesce(sum(amount_cents), 0)::BIGINT AS amount_cents"""

STREAM_RFM_TOTALS = f"""
SELECT customer_id, max(purchased_at)::DATE AS last_purchase_on, {_RECEIPT_TOTALS}
FROM (SELECT DISTINCT * FROM purchase_lines) WHERE customer_id IS NOT NULL GROUP BY customer_id"""

STREAM_MONTHLY_VISITS = """
SELECT customer_id, date_trunc('month', visited_at)::DATE AS month_start,
    count(DISTINCT visit_id) AS visits
FROM web_visits WHERE customer_id IS NOT NULL GROUP BY ALL"""

STREAM_SEGMENT_REVENUE = f"""
SELECT purchased_at::DATE AS purchase_date, coalesce(segment, 'Unknown') AS segment,
    {_RECEIPT_TOTALS}
FROM (SELECT DISTINCT * FROM purchase_lines) LEFT JOIN ({RFM_SCORING}) ON id = customer_id
GROUP BY ALL"""

STREAM_CLV_SCORING = f"""
SELECT DISTINCT update_id, id,
    {SPENDING} * (1 + {ACCEPTANCES} / 5)
        * (1 - if(recency / longest > 1, 1, recency / longest)) AS clv,
    {CLV_TIER_EXPR} AS clv_segment
FROM profile_updates, (
    SELECT max(recency) AS longest, quantile_cont(clv, [0.25, 0.5, 0.75]) AS edges
    FROM ({CLV_TIERING}))
WHERE NOT is_deleted"""

STREAM_TIER_CHANGES = f"""
SELECT update_id, id,
    coalesce(lag(scored.clv_segment) OVER (PARTITION BY id ORDER BY changed_at, update_id),
        stored.clv_segment) AS old_tier,
    scored.clv_segment AS new_tier,
    if(list_position({list(TIERS)}, new_tier) > list_position({list(TIERS)}, old_tier),
        'up', 'down') AS direction
FROM ({STREAM_CLV_SCORING}) AS scored
JOIN (SELECT DISTINCT update_id, changed_at FROM profile_updates) USING (update_id)
LEFT JOIN ({CLV_TIERING}) AS stored USING (id)
WHERE scored.clv_segment IS NOT NULL QUALIFY old_tier != new_tier"""

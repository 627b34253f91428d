"""DuckDB SQL equivalents of the ``updates`` jobs."""

from patronlens.plans.scoring_sql import clv_tiers_sql, rfm_scores_sql
from patronlens.schema import CUSTOMER_SCHEMA

MERGE_PROFILE_UPDATES = f"""
SELECT {", ".join(CUSTOMER_SCHEMA)}, update_id AS last_update_id FROM profile_updates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
    AND NOT is_deleted
UNION ALL SELECT *, NULL FROM customer_profiles ANTI JOIN profile_updates USING (id)"""

_OLD, _NEW = (
    f"SELECT id, segment, clv_segment FROM ({rfm_scores_sql(table)}) JOIN ({clv_tiers_sql(table)}) USING (id)"
    for table in ("customer_profiles", f"({MERGE_PROFILE_UPDATES})")
)
RESEGMENT_AFTER_UPDATES = f"""
SELECT id,
    CASE WHEN old.id IS NULL THEN 'added' WHEN new.id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    old.segment AS old_segment, new.segment AS new_segment,
    old.clv_segment AS old_tier, new.clv_segment AS new_tier
FROM ({_OLD}) AS old FULL JOIN ({_NEW}) AS new USING (id)
WHERE change_kind != 'changed' OR old_segment IS DISTINCT FROM new_segment
    OR old_tier IS DISTINCT FROM new_tier"""

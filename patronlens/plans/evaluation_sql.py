"""DuckDB SQL equivalents of the ``evaluation`` jobs that do not need a fitted clustering model."""

from patronlens.operators.reports import PROFILE_MEASURES
from patronlens.plans.preparation_sql import (
    CLEAN_CUSTOMERS,
    CLUSTER_FEATURES,
    STANDARDIZE_FEATURES,
)
from patronlens.plans.scoring_sql import CLV_TIERING, RFM_SCORING
from patronlens.schema import Z_COLUMNS

POINTS = f"SELECT id, [{', '.join(Z_COLUMNS)}] AS point FROM ({STANDARDIZE_FEATURES})"

_CENTROID_EXPR = (
    f"[{', '.join(f'avg(point[{axis + 1}])' for axis in range(len(Z_COLUMNS)))}]"
)
_GROUP_CTES = f"""
members AS MATERIALIZED (
    FROM ({POINTS}) JOIN (
        SELECT id, 'rfm' AS labelling, segment AS label FROM ({RFM_SCORING})
        UNION ALL SELECT id, 'clv', clv_segment FROM ({CLV_TIERING})) USING (id)
    WHERE label IS NOT NULL),
centroids AS (
    SELECT labelling, label, count(*) AS size, {_CENTROID_EXPR} AS centroid FROM members GROUP BY ALL),
wholes AS (
    SELECT labelling, count(*) AS n, count(DISTINCT label) AS k, {_CENTROID_EXPR} AS centre,
        k BETWEEN 2 AND n - 1 AS defined
    FROM members GROUP BY labelling)"""

SEGMENT_DISPERSION = f"""
WITH {_GROUP_CTES}
SELECT labelling, n AS customers, k::INT AS group_count,
    sum(list_distance(point, centroid) ** 2) AS inertia,
    sum(list_distance(centroid, centre) ** 2) AS between_dispersion,
    CASE WHEN NOT defined THEN NULL WHEN inertia = 0 THEN 1
        ELSE (between_dispersion / (k - 1)) / (inertia / (n - k)) END AS calinski_harabasz
FROM members JOIN centroids USING (labelling, label) JOIN wholes USING (labelling)
GROUP BY labelling, n, k, defined"""

SEGMENT_DAVIES_BOULDIN = f"""
WITH {_GROUP_CTES},
scatters AS (
    SELECT labelling, label, centroid, avg(list_distance(point, centroid)) AS scatter
    FROM members JOIN centroids USING (labelling, label) GROUP BY ALL),
worst AS (
    SELECT labelling, own.label, other.label AS closest_label, coalesce(
        (own.scatter + other.scatter) / nullif(list_distance(own.centroid, other.centroid), 0), 0)
        AS worst_ratio
    FROM scatters AS own JOIN scatters AS other USING (labelling) JOIN wholes USING (labelling)
    WHERE own.label != other.label AND defined
    QUALIFY row_number() OVER (
        PARTITION BY labelling, own.label ORDER BY worst_ratio DESC, other.label) = 1)
SELECT labelling, label, scatter, closest_label, worst_ratio,
    avg(worst_ratio) OVER (PARTITION BY labelling) AS davies_bouldin
FROM scatters LEFT JOIN worst USING (labelling, label)"""

SEGMENT_SILHOUETTE = f"""
WITH {_GROUP_CTES},
means AS (
    SELECT labelling, own.id, own.label, other.label AS other_label,
        avg(list_distance(own.point, other.point)) FILTER (own.id != other.id) AS distance
    FROM members AS own JOIN members AS other USING (labelling) GROUP BY ALL),
scores AS (
    SELECT labelling, label, min(distance) FILTER (label = other_label) AS a,
        min(distance) FILTER (label != other_label) AS b,
        coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS score
    FROM means GROUP BY labelling, label, id)
SELECT labelling, label, count(*) AS customers, avg(score) FILTER (defined) AS label_silhouette,
    sum(sum(score) FILTER (defined)) OVER (PARTITION BY labelling) / n AS overall_silhouette
FROM scores JOIN wholes USING (labelling) GROUP BY labelling, label, n"""

SEGMENT_PROFILES = f"""
SELECT segment, count(*) AS customers, 100 * count(*) / sum(count(*)) OVER () AS percent,
    {", ".join(f"avg({name}) AS {name}_mean" for name in PROFILE_MEASURES)}
FROM ({CLUSTER_FEATURES})
JOIN (SELECT * EXCLUDE (income, recency) FROM ({CLEAN_CUSTOMERS})) USING (id)
JOIN (SELECT id, segment FROM ({RFM_SCORING})) USING (id) GROUP BY segment"""

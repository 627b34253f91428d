"""DuckDB SQL equivalents of the ``profiles`` jobs."""

from collections.abc import Iterable

from patronlens.plans.preparation_sql import (
    CLUSTER_FEATURES,
    ENROLLED_ON,
    FEATURE_MATRIX,
    IMPUTE_INCOME,
    INCOME_VALUE,
    PREPARE_CUSTOMERS,
    STANDARDIZE_FEATURES,
)
from patronlens.plans.scoring_sql import CLV_TIERING
from patronlens.schema import CUSTOMER_SCHEMA, FEATURES, Z_COLUMNS

_INTEGER_COLUMNS = [
    name for name, dtype in CUSTOMER_SCHEMA.items() if dtype == "bigint"
]


def unpivot_sql(source: str, columns: Iterable[str], dtype: str = "DOUBLE") -> str:
    """Build a query that unpivots ``columns`` into rows of ``id``, ``column_name``, ``value``."""
    names = list(columns)
    values = ", ".join(f"{name}::{dtype}" for name in names)
    return f"SELECT id, unnest({names}) AS column_name, unnest([{values}]) AS value FROM ({source})"


def _describe_sql(source: str, columns: Iterable[str]) -> str:
    return f"""
    SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS minimum, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
        quantile_cont(value, 0.75) AS p75, max(value) AS maximum
    FROM ({unpivot_sql(source, columns)}) GROUP BY column_name"""


VALIDATE_CUSTOMERS = f"""
SELECT id, column_name, CASE
        WHEN value IS NULL THEN 'missing'
        WHEN column_name = 'income' AND {INCOME_VALUE} IS NULL THEN 'not_a_number'
        WHEN column_name = 'dt_customer' AND {ENROLLED_ON} IS NULL THEN 'not_a_date'
        WHEN column_name LIKE 'acceptedcmp%' AND value NOT IN ('0', '1') THEN 'not_a_flag'
        WHEN column_name IN {(*_INTEGER_COLUMNS, "income")} AND try_cast(value AS DOUBLE) < 0
            THEN 'negative' END AS problem,
    value AS raw_value
FROM ({unpivot_sql("FROM customer_profiles", list(CUSTOMER_SCHEMA)[1:], "VARCHAR")})
JOIN customer_profiles USING (id) WHERE problem IS NOT NULL"""

TABLE_SHAPE = f"""
SELECT count(*) AS row_count, {len(CUSTOMER_SCHEMA)} AS column_count FROM customer_profiles"""

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS column_no, '{dtype}' AS data_type,
        count({name}) AS filled_count, count(*) - count({name}) AS null_count,
        count(*) AS row_count, {len(CUSTOMER_SCHEMA)} AS column_count FROM customer_profiles"""
    for position, (name, dtype) in enumerate(CUSTOMER_SCHEMA.items(), 1)
)

PREVIEW_CUSTOMERS = "SELECT * FROM customer_profiles ORDER BY id LIMIT 5"

DESCRIBE_CUSTOMERS = _describe_sql(
    f"SELECT * REPLACE ({INCOME_VALUE} AS income) FROM customer_profiles",
    [*_INTEGER_COLUMNS, "income"],
)

_DERIVED_STATS = _describe_sql(
    f"FROM ({PREPARE_CUSTOMERS}) JOIN (SELECT id, clv FROM ({CLV_TIERING})) USING (id)",
    ["age", "tenure_days", "total_spending", "total_purchases", "clv"],
)
DESCRIBE_DERIVED = f"SELECT * RENAME (column_name AS measure) FROM ({_DERIVED_STATS})"

COLUMN_RANGES = f"SELECT column_name, minimum, maximum FROM ({_DERIVED_STATS})"

_ZERO_SNAPPED_STATS = ", ".join(
    f"if(abs({name}) < 1e-9, 0, {name}) AS {name}"
    for name in ("mean", "std", "minimum", "p25", "p50", "p75", "maximum")
)
DESCRIBE_FEATURES = f"""
SELECT stage, regexp_replace(column_name, '^z_', '') AS feature, value_count, {_ZERO_SNAPPED_STATS} FROM (
    SELECT 'raw' AS stage, * FROM ({_describe_sql(FEATURE_MATRIX, FEATURES)})
    UNION ALL SELECT 'scaled', * FROM ({_describe_sql(STANDARDIZE_FEATURES, Z_COLUMNS)}))"""

INCOME_HISTOGRAM = f"""
WITH incomes AS ({IMPUTE_INCOME}),
bins AS (
    SELECT bin_no::INT AS bin_no, low + (high - low) * (bin_no - 1) / 20 AS lower_edge,
        if(bin_no = 20, high, low + (high - low) * bin_no / 20) AS upper_edge, high
    FROM (SELECT min(income) AS low, max(income) AS high FROM incomes), range(1, 21) AS t(bin_no)
    WHERE low < high OR (low = high AND bin_no = 1))
SELECT bin_no, lower_edge, upper_edge, (
    SELECT count(*) FROM incomes
    WHERE income >= lower_edge AND (income < upper_edge OR upper_edge = high)) AS customers
FROM bins"""

FEATURE_CORRELATIONS = f"""
WITH features AS ({unpivot_sql(CLUSTER_FEATURES, FEATURES)})
SELECT x.column_name AS feature_x, y.column_name AS feature_y,
    count(x.value + y.value) AS pair_count,
    round_even(nullif(corr(x.value, y.value), 'NaN') * 100, 0) / 100 AS correlation
FROM features AS x JOIN features AS y USING (id) GROUP BY ALL"""

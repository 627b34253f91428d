"""DuckDB SQL equivalents of the ``preparation`` jobs."""

from patronlens.schema import (
    CAMPAIGN_COLUMNS,
    CHANNEL_COLUMNS,
    CUSTOMER_SCHEMA,
    FEATURES,
    SPEND_COLUMNS,
)

SPENDING, PURCHASES, ACCEPTANCES = (
    "(" + " + ".join(f"coalesce({name}, 0)" for name in columns) + ")"
    for columns in (SPEND_COLUMNS, CHANNEL_COLUMNS, CAMPAIGN_COLUMNS)
)
TOTALS = f"""{SPENDING} AS total_spending, {PURCHASES} AS total_purchases,
    {ACCEPTANCES} AS campaign_acceptances"""

INCOME_VALUE = r"""CASE
    WHEN regexp_full_match(income, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(income AS DOUBLE)) THEN try_cast(income AS DOUBLE) END"""

ENROLLED_ON = """CASE
    WHEN regexp_full_match(dt_customer, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
        AND dt_customer NOT LIKE '%0000' THEN try_strptime(dt_customer, '%d-%m-%Y')::DATE END"""

IMPUTE_INCOME = f"""
SELECT id, income_value, coalesce(income_value, median(income_value) OVER ()) AS income,
    income_value IS NULL AS is_imputed
FROM (SELECT id, {INCOME_VALUE} AS income_value FROM customer_profiles)"""

PREPARE_CUSTOMERS = f"""
SELECT id, enrolled_on, year(max(enrolled_on) OVER ()) - year_birth AS age,
    (max(enrolled_on) OVER () - enrolled_on)::INT AS tenure_days, {TOTALS}, filled.income
FROM (SELECT *, {ENROLLED_ON} AS enrolled_on FROM customer_profiles)
JOIN ({IMPUTE_INCOME}) AS filled USING (id)"""

CAP_OUTLIERS = f"""
SELECT id, income,
    if(income < quantile_cont(income, 0.98) OVER (), income, quantile_cont(income, 0.99) OVER ())
        AS income_capped,
    year_birth,
    if(year_birth < quantile_cont(year_birth, 0.98) OVER (), year_birth,
        quantile_cont(year_birth, 0.99) OVER ()) AS year_birth_capped
FROM ({IMPUTE_INCOME}) JOIN (SELECT id, year_birth FROM customer_profiles) USING (id)"""

CLEAN_CUSTOMERS = f"""
SELECT * FROM (
    SELECT stored.* REPLACE (income_capped AS income, year_birth_capped AS year_birth)
    FROM customer_profiles AS stored JOIN ({CAP_OUTLIERS}) USING (id))
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in CUSTOMER_SCHEMA)}"""

CLEANING_AUDIT = f"""
WITH incomes AS (
    SELECT filled.*, stored.income AS typed, year_birth
    FROM ({IMPUTE_INCOME}) AS filled JOIN customer_profiles AS stored USING (id)),
thresholds AS (
    SELECT count(*) AS input_rows, count(*) - count(typed) AS incomes_missing,
        count(typed) - count(income_value) AS incomes_unreadable,
        median(income_value) AS income_median,
        quantile_cont(income, 0.98) AS income_p98, quantile_cont(income, 0.99) AS income_p99,
        quantile_cont(year_birth, 0.98) AS birth_p98, quantile_cont(year_birth, 0.99) AS birth_p99
    FROM incomes),
kept AS ({CLEAN_CUSTOMERS})
SELECT *, (SELECT count(*) FROM incomes WHERE income >= income_p98) AS incomes_capped,
    (SELECT count(*) FROM incomes WHERE year_birth >= birth_p98) AS births_capped,
    input_rows - (SELECT count(*) FROM kept) AS rows_dropped,
    (SELECT count(*) FROM kept) AS rows_kept,
    (SELECT count(*) FROM kept WHERE {SPENDING} = 0) AS zero_spenders
FROM thresholds"""

CLUSTER_FEATURES = f"""
SELECT id, income, recency, total_spending, total_purchases, campaign_acceptances,
    kidhome + teenhome AS total_children,
    (total_purchases + numwebvisitsmonth)
        / nullif(max(total_purchases) OVER () + max(numwebvisitsmonth) OVER (), 0)
        AS engagement_score,
    {" + ".join(f"({name} > 0)::INT" for name in CHANNEL_COLUMNS)} AS purchase_diversity,
    mntmeatproducts / nullif(total_spending, 0) AS meat_share,
    mntwines / nullif(total_spending, 0) AS wine_share,
    mntfruits / nullif(total_spending, 0) AS fruit_share,
    right(max(if({ENROLLED_ON} IS NULL, NULL, dt_customer)) OVER (), 4)::INT - year_birth AS age
FROM (SELECT *, {TOTALS} FROM ({CLEAN_CUSTOMERS}))"""

FEATURE_MATRIX = f"""
SELECT id, {", ".join(f"{name}::DOUBLE AS {name}" for name in FEATURES)} FROM ({CLUSTER_FEATURES})
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in FEATURES)}"""

_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0)"
    f" AS z_{name}"
    for name in FEATURES
)
STANDARDIZE_FEATURES = f"SELECT id, {_Z_SCORES} FROM ({FEATURE_MATRIX})"

"""DuckDB SQL equivalents of the ``exports`` jobs."""

from patronlens.plans.preparation_sql import INCOME_VALUE, TOTALS
from patronlens.plans.profiles_sql import unpivot_sql
from patronlens.schema import CUSTOMER_SCHEMA

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_NUMBERED_COLUMNS = list(enumerate(CUSTOMER_SCHEMA.items(), 1))


def _is_integer_sql(expr: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS BIGINT) IS NOT NULL)"


_BAD_COLUMN_CASES = " ".join(
    f"WHEN fields[{position}] != '' AND NOT {_is_integer_sql(f'fields[{position}]')} THEN '{name}'"
    for position, (name, dtype) in _NUMBERED_COLUMNS
    if dtype == "bigint"
)
VALIDATED_LINES = f"""
SELECT *, CASE {_BAD_COLUMN_CASES} END AS bad_column, CASE
    WHEN line_text = '' OR starts_with(line_text, 'ID,')
        OR starts_with(line_text, chr(65279) || 'ID,') THEN 'skipped'
    WHEN NOT regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{24}}') THEN 'malformed'
    WHEN fields[1] = '' THEN 'missing_id'
    WHEN bad_column IS NOT NULL THEN 'bad_number'
    ELSE 'loaded' END AS status
FROM (
    SELECT *, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] AS fields
    FROM export_lines)"""

_TYPED_COLUMNS = ", ".join(
    f"try_cast(nullif(fields[{position}], '') AS {dtype}) AS {name}"
    for position, (name, dtype) in _NUMBERED_COLUMNS
)
_VALID_LINES = f"""
SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1 AS is_last
FROM (
    SELECT file_name, line_no, line_text, {_TYPED_COLUMNS}
    FROM ({VALIDATED_LINES}) WHERE status = 'loaded')"""

EXPORTED_CUSTOMERS = (
    f"SELECT {', '.join(CUSTOMER_SCHEMA)} FROM ({_VALID_LINES}) WHERE is_last"
)

CSV_REJECT_REPORT = f"""
SELECT file_name, line_no, status AS reason,
    if(status = 'bad_number', bad_column, NULL) AS bad_column, line_text
FROM ({VALIDATED_LINES}) WHERE status NOT IN ('skipped', 'loaded')
UNION ALL
SELECT file_name, line_no, 'superseded', NULL, line_text FROM ({_VALID_LINES}) WHERE NOT is_last"""

INFER_CSV_SCHEMA = f"""
SELECT column_no, column_name, CASE
        WHEN text_values > 0 OR integer_values + decimal_values = 0 THEN 'string'
        WHEN decimal_values > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
    empty_values, integer_values, decimal_values, text_values
FROM (
    SELECT column_no, column_name, count(*) FILTER (field = '') AS empty_values,
        count(*) FILTER ({_is_integer_sql("field")}) AS integer_values,
        count({INCOME_VALUE.replace("income", "field")}) - integer_values AS decimal_values,
        count(*) - empty_values - integer_values - decimal_values AS text_values
    FROM (
        SELECT unnest(range(1, 26))::INT AS column_no, unnest({list(CUSTOMER_SCHEMA)}) AS column_name,
            unnest(fields) AS field
        FROM ({VALIDATED_LINES}) WHERE status NOT IN ('skipped', 'malformed'))
    GROUP BY column_no, column_name)"""

_BASE, _EXPORT = (
    unpivot_sql(
        f"SELECT id, recency, {INCOME_VALUE} AS income, {TOTALS} FROM {source}",
        [
            "recency",
            "income",
            "total_spending",
            "total_purchases",
            "campaign_acceptances",
        ],
    )
    for source in ("customer_profiles", f"({EXPORTED_CUSTOMERS})")
)
EXPORT_DRIFT = f"""
SELECT column_name AS measure, count(old) AS base_count, count(new) AS export_count,
    avg(old) AS base_mean, avg(new) AS export_mean, max(gap) AS ks_distance
FROM (
    SELECT *, abs(count(old) OVER so_far / nullif(count(old) OVER whole, 0)
        - count(new) OVER so_far / nullif(count(new) OVER whole, 0)) AS gap
    FROM (
        SELECT column_name, value, value AS old, NULL AS new FROM ({_BASE})
        UNION ALL SELECT column_name, value, NULL, value FROM ({_EXPORT}))
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY value))
GROUP BY column_name"""

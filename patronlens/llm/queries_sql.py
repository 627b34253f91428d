"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), ahead AS (
    SELECT doc_id, number, list(line) OVER next AS run, list(number) OVER next AS numbers
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW next AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later AS (
    SELECT doc_id, number, numbers[size] AS last_number
    FROM ahead, range(1, 4) AS sizes(size)
    WHERE size <= len(run) AND (size = 3 OR length(array_to_string(run[:size], '')) >= 200)
    QUALIFY row_number() OVER (PARTITION BY run[:size] ORDER BY doc_id, number) > 1
), deleted AS (
    SELECT DISTINCT doc_id, unnest(generate_series(number, last_number)) AS number, true AS goes
    FROM later
), rebuilt AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text,
        list(number::INTEGER ORDER BY number) FILTER (goes) AS deleted_lines
    FROM lines LEFT JOIN deleted USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(deleted_lines, []) AS deleted_lines,
    coalesce(len(deleted_lines), 0) AS n_deleted
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

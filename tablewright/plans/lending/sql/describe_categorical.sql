WITH accepted AS (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM accepted_loans),
rejected AS (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM rejected_loans),
cells AS (
    SELECT 'accepted_loans' AS table_name, * FROM (UNPIVOT accepted ON COLUMNS(*))
    UNION ALL SELECT 'rejected_loans', * FROM (UNPIVOT rejected ON COLUMNS(*))
),
levels AS (
    SELECT table_name, name AS column_name, value.text AS text, count(value.text) AS n
    FROM cells WHERE value.kind = 'VARCHAR' GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS value_count, count(text) AS distinct_count,
       first(text ORDER BY n DESC, text) AS top_value, nullif(max(n), 0) AS top_count,
       100 * top_count / value_count AS top_pct
FROM levels GROUP BY table_name, column_name

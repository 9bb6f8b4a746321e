WITH current AS (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM applications),
earlier AS (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM previous_application),
accepted AS (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM accepted_loans),
rejected AS (SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} FROM rejected_loans),
cells AS (
    SELECT 'applications' AS table_name, * FROM (UNPIVOT current ON COLUMNS(*))
    UNION ALL SELECT 'previous_application', * FROM (UNPIVOT earlier ON COLUMNS(*))
    UNION ALL SELECT 'accepted_loans', * FROM (UNPIVOT accepted ON COLUMNS(*))
    UNION ALL SELECT 'rejected_loans', * FROM (UNPIVOT rejected ON COLUMNS(*))
),
counts AS (
    SELECT table_name, name AS column_name,
           CASE value.kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(value.kind) END AS data_type,
           count(*) AS n,
           count(*) FILTER (value.text IS NULL OR value.kind = 'DOUBLE' AND value.text LIKE '%nan')
               AS missing
    FROM cells GROUP BY ALL
)
SELECT table_name, column_name, data_type,
       count(*) OVER (PARTITION BY table_name, data_type)::INT AS columns_of_type,
       n AS row_count, missing AS missing_count, missing > 0 AS any_missing,
       round_even(1000 * missing / n, 0) / 10 AS missing_pct
FROM counts

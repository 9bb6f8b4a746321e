WITH accepted AS (
    SELECT coalesce(NOT isnan(loan_amnt), false) AS usable,
           {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR}
    FROM accepted_loans
),
without_nan AS (
    SELECT * REPLACE (nullif(amount_requested, 'nan') AS amount_requested,
                      nullif(risk_score, 'nan') AS risk_score)
    FROM rejected_loans
),
rejected AS (
    SELECT row_number() OVER (PARTITION BY without_nan) = 1 AS usable,
           {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR}
    FROM without_nan
),
cells AS (
    SELECT 'accepted_loans' AS table_name, * FROM (UNPIVOT accepted ON COLUMNS(* EXCLUDE (usable)))
    UNION ALL SELECT 'rejected_loans', * FROM (UNPIVOT rejected ON COLUMNS(* EXCLUDE (usable)))
),
levels AS (
    SELECT table_name, name AS column_name, value.kind = 'VARCHAR' AS is_text, value.text AS text,
           count(*) AS raw_rows, count(value.text) FILTER (usable) AS n
    FROM cells GROUP BY ALL
)
SELECT table_name, column_name,
       table_name = 'accepted_loans' AND 10000 * sum(if(
           text IS NULL OR NOT is_text AND text LIKE '%nan', raw_rows, 0)) > 7005 * sum(raw_rows)
           AS is_sparse,
       is_text AND 100 * max(n) > 95 * sum(n) AS near_constant,
       is_text AND count(*) FILTER (n > 0) > if(table_name = 'accepted_loans', 1000, 1010)
           AS too_many_levels,
       is_text AND 20 * sum(n) < sum(raw_rows) AS nearly_empty,
       is_sparse OR near_constant OR too_many_levels OR nearly_empty AS dropped
FROM levels GROUP BY table_name, column_name, is_text

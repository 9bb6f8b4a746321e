WITH differences AS (
    SELECT unnest(['loan_amnt', 'loan_amnt', 'fico_range_high', 'last_fico_range_high',
                   'last_fico_range_high']) AS left_column,
           unnest(['funded_amnt', 'funded_amnt_inv', 'fico_range_low', 'last_fico_range_low',
                   'fico_range_high']) AS right_column,
           unnest([loan_amnt - funded_amnt, loan_amnt - funded_amnt_inv,
                   fico_range_high - fico_range_low, last_fico_range_high - last_fico_range_low,
                   last_fico_range_high - fico_range_high]) AS difference
    FROM {{finite accepted_loans}}
)
SELECT left_column, right_column, difference, count(*) AS row_count,
       count(*) / sum(count(difference)) OVER pair AS share,
       sum(count(*) FILTER (difference IS DISTINCT FROM 0)) OVER pair::BIGINT AS differing_rows
FROM differences
GROUP BY left_column, right_column, difference
WINDOW pair AS (PARTITION BY left_column, right_column)
QUALIFY difference IS NOT NULL

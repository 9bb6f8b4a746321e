WITH sets (table_name, copies) AS (
    SELECT 'bureau_balance', count(*) FROM {{nan_free bureau_balance}} AS line GROUP BY line
    UNION ALL
    SELECT 'pos_cash_balance', count(*) FROM {{nan_free pos_cash_balance}} AS line GROUP BY line
    UNION ALL
    SELECT 'credit_card_balance', count(*)
    FROM {{nan_free credit_card_balance}} AS line GROUP BY line
    UNION ALL
    SELECT 'installments_payments', count(*)
    FROM {{nan_free installments_payments}} AS line GROUP BY line
    UNION ALL
    SELECT 'rejected_loans', count(*) FROM {{nan_free rejected_loans}} AS line GROUP BY line
)
SELECT table_name, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS duplicate_count,
       count(*) FILTER (copies > 1) AS duplicated_sets, max(copies) AS largest_set,
       100 * duplicate_count / row_count AS duplicate_pct
FROM sets GROUP BY table_name

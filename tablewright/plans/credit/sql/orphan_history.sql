WITH orphans (child_table, missing_id, parent_table) AS (
    SELECT 'bureau', sk_id_curr, 'applications'
    FROM bureau ANTI JOIN applications USING (sk_id_curr)
    UNION ALL SELECT 'previous_application', sk_id_curr, 'applications'
    FROM previous_application ANTI JOIN applications USING (sk_id_curr)
    UNION ALL SELECT 'bureau_balance', sk_id_bureau, 'bureau'
    FROM bureau_balance ANTI JOIN bureau USING (sk_id_bureau)
    UNION ALL SELECT 'pos_cash_balance', sk_id_prev, 'previous_application'
    FROM pos_cash_balance ANTI JOIN previous_application USING (sk_id_prev)
    UNION ALL SELECT 'credit_card_balance', sk_id_prev, 'previous_application'
    FROM credit_card_balance ANTI JOIN previous_application USING (sk_id_prev)
    UNION ALL SELECT 'installments_payments', sk_id_prev, 'previous_application'
    FROM installments_payments ANTI JOIN previous_application USING (sk_id_prev)
)
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL

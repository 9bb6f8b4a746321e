WITH everything AS (
    SELECT 'application' AS kind, sk_id_prev, sk_id_curr, NULL::INT AS months_balance
    FROM previous_application
    UNION ALL SELECT 'pos', sk_id_prev, sk_id_curr, months_balance FROM pos_cash_balance
    UNION ALL SELECT 'card', sk_id_prev, sk_id_curr, months_balance FROM credit_card_balance
    UNION ALL SELECT 'payment', sk_id_prev, sk_id_curr, NULL FROM installments_payments
)
SELECT sk_id_prev, bool_or(kind = 'application') AS has_application,
       nullif(count(*) FILTER (kind = 'pos'), 0) AS pos_rows,
       nullif(count(*) FILTER (kind = 'card'), 0) AS card_rows,
       nullif(count(*) FILTER (kind = 'payment'), 0) AS payment_rows,
       max(months_balance) AS latest_month, count(DISTINCT sk_id_curr) AS applicant_count
FROM everything GROUP BY sk_id_prev

WITH flags AS (
    SELECT sk_id_curr,
           sk_id_curr IN (SELECT sk_id_curr FROM bureau) AS has_bureau,
           sk_id_curr IN (SELECT sk_id_curr FROM previous_application
                          SEMI JOIN pos_cash_balance USING (sk_id_prev)) AS has_pos,
           sk_id_curr IN (SELECT sk_id_curr FROM previous_application
                          SEMI JOIN credit_card_balance USING (sk_id_prev)) AS has_card
    FROM applications
)
SELECT *, CASE WHEN has_bureau AND has_pos AND has_card THEN 'full_history'
               WHEN has_bureau OR has_pos OR has_card THEN 'partial'
               ELSE 'no_history' END AS cohort
FROM flags

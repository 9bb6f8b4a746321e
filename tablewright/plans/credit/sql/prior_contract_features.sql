SELECT sk_id_prev, sk_id_curr,
       amt_credit / nullif(cnt_payment, 0) AS amt_annuity_plain,
       amt_annuity - amt_annuity_plain AS amt_annuity_diff,
       amt_annuity_diff / nullif(amt_annuity_plain, 0) AS int_rate_plain,
       int_rate_plain - rate_interest_primary AS int_rate_plain_diff,
       amt_annuity / nullif(amt_credit, 0) AS amt_annuity_credit_ratio,
       amt_annuity_plain / nullif(amt_annuity, 0) AS amt_annuity_plain_ratio,
       amt_goods_price / nullif(amt_credit, 0) AS amt_goods_price_credit_ratio,
       amt_down_payment / nullif(amt_credit, 0) AS amt_down_payment_credit_ratio,
       1 / nullif(cnt_payment, 0) AS cnt_payment_inv,
       list_position(['N', 'Y'], flag_last_appl_per_contract) - 1 AS flag_last_appl_per_contract,
       list_position(['MONDAY', 'TUESDAY', 'WEDNESDAY', 'THURSDAY', 'FRIDAY', 'SATURDAY', 'SUNDAY'],
                     weekday_appr_process_start) AS weekday_appr_process_start_ordinal
FROM {{finite previous_application}}

SELECT sk_id_curr, sk_id_bureau, credit_type, credit_active, amt_credit_sum_debt
FROM {{finite bureau}}
QUALIFY row_number() OVER (
    PARTITION BY sk_id_curr ORDER BY amt_credit_sum_debt DESC NULLS LAST, sk_id_bureau
) = 1

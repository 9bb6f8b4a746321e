SELECT row_number() OVER (ORDER BY sk_id_curr, sk_id_prev, num_instalment_number DESC)
           AS row_position,
       sk_id_curr, sk_id_prev, num_instalment_number
FROM installments_payments
QUALIFY row_position <= 50 OR row_position > count(*) OVER () - 50

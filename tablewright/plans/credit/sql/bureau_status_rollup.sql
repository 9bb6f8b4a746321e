SELECT sk_id_bureau, months_balance, status,
       count(*) OVER credit AS months_balance_count,
       avg((status IS NOT DISTINCT FROM '0')::INT) OVER credit AS status_0_mean,
       avg((status IS NOT DISTINCT FROM '1')::INT) OVER credit AS status_1_mean,
       avg((status IS NOT DISTINCT FROM '2')::INT) OVER credit AS status_2_mean,
       avg((status IS NOT DISTINCT FROM '3')::INT) OVER credit AS status_3_mean,
       avg((status IS NOT DISTINCT FROM '4')::INT) OVER credit AS status_4_mean,
       avg((status IS NOT DISTINCT FROM '5')::INT) OVER credit AS status_5_mean,
       avg((status IS NOT DISTINCT FROM 'C')::INT) OVER credit AS status_c_mean,
       avg((status IS NOT DISTINCT FROM 'X')::INT) OVER credit AS status_x_mean
FROM bureau_balance
WINDOW credit AS (PARTITION BY sk_id_bureau)
QUALIFY months_balance = max(months_balance) OVER credit

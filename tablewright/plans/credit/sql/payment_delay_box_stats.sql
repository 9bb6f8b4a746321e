WITH delays AS (
    SELECT name_contract_type, days_entry_payment - days_instalment AS delay
    FROM installments_payments JOIN previous_application USING (sk_id_prev)
    WHERE isfinite(delay) AND name_contract_type IS NOT NULL
),
boxes AS (
    SELECT name_contract_type, quantile_cont(delay, 0.25) AS q1, median(delay) AS median_delay,
           quantile_cont(delay, 0.75) AS q3
    FROM delays GROUP BY name_contract_type
),
fenced AS (
    SELECT *, delay BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM delays JOIN boxes USING (name_contract_type)
)
SELECT name_contract_type, count(*) AS payment_count, avg(delay) AS mean_delay,
       q1, median_delay, q3,
       min(delay) FILTER (inside) AS whisker_low, max(delay) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY name_contract_type, q1, median_delay, q3

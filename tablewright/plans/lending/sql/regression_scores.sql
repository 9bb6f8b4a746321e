WITH errors AS (
    SELECT model, int_rate, int_rate - avg(int_rate) OVER (PARTITION BY model, level) AS error
    FROM (UNPIVOT accepted_loans ON grade, sub_grade INTO NAME model VALUE level)
    WHERE isfinite(int_rate)
)
SELECT model, count(error) AS row_count,
       1 - avg(error ** 2) / nullif(var_pop(int_rate), 0) AS r2,
       1 - var_pop(error) / nullif(var_pop(int_rate), 0) AS explained_variance,
       avg(abs(error)) AS mae, median(abs(error)) AS median_ae,
       avg(error ** 2) AS mse, sqrt(mse) AS rmse
FROM (SELECT unnest(['grade', 'sub_grade']) AS model) LEFT JOIN errors USING (model)
GROUP BY model

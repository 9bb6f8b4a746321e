WITH measured AS (
    SELECT id, x > quantile_cont(x, 0.05) OVER own AND x < quantile_cont(x, 0.95) OVER own AS inside
    FROM {{loan_numbers}}
    WHERE feature IN ('loan_amnt', 'int_rate', 'annual_inc', 'dti', 'revol_util')
    WINDOW own AS (PARTITION BY feature)
)
SELECT id, loan_amnt, int_rate, annual_inc, dti, revol_util
FROM accepted_loans
WHERE id IN (SELECT id FROM measured WHERE inside GROUP BY id HAVING count(*) = 5)

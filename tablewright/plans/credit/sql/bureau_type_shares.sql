WITH reduced AS (
    SELECT sk_id_curr,
           replace(if(credit_type IS NOT NULL
                      AND 200 * count(*) OVER (PARTITION BY credit_type) < count(*) OVER (),
                      'Other loan types', credit_type), ' ', '_') AS own_type
    FROM bureau
),
compared AS (
    SELECT *, unnest((SELECT list(DISTINCT own_type) FROM reduced WHERE own_type IS NOT NULL))
                  AS credit_type_red
    FROM reduced
)
SELECT sk_id_curr, credit_type_red,
       count(*) FILTER (own_type = credit_type_red) AS credit_count,
       credit_count / count(*) AS share
FROM compared GROUP BY sk_id_curr, credit_type_red

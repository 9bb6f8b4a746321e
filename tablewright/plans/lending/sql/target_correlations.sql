WITH ranked AS (
    SELECT feature,
           rank() OVER (PARTITION BY feature ORDER BY x)
               + count(*) OVER (PARTITION BY feature, x) / 2 AS own_rank,
           rank() OVER (PARTITION BY feature ORDER BY int_rate)
               + count(*) OVER (PARTITION BY feature, int_rate) / 2 AS rate_rank
    FROM {{loan_numbers}} JOIN accepted_loans USING (id)
    WHERE x IS NOT NULL AND isfinite(int_rate)
),
strong AS (
    SELECT feature, if(corr(own_rank, rate_rank) > 0, 'positive', 'negative') AS direction,
           count(*) AS pair_count, round(corr(own_rank, rate_rank), 2) AS rho
    FROM ranked GROUP BY feature
    HAVING isfinite(rho) AND abs(corr(own_rank, rate_rank)) > 0.1
)
SELECT *, row_number() OVER (PARTITION BY direction ORDER BY abs(rho) DESC, feature)::INT
              AS strength_rank
FROM strong

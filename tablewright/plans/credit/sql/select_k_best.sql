WITH members AS (
    SELECT cohort, target,
           if(typeof(COLUMNS(* EXCLUDE (sk_id_curr, target, cohort))) = 'VARCHAR', NULL,
              try_cast(COLUMNS(* EXCLUDE (sk_id_curr, target, cohort)) AS DOUBLE))
    FROM applications JOIN (SELECT sk_id_curr, cohort FROM {{history_cohorts}}) USING (sk_id_curr)
    WHERE target IN (0, 1) AND cohort <> 'partial'
),
classes AS (
    SELECT cohort, feature, count(*) AS n, avg(x) AS mean, var_pop(x) * count(*) AS squares,
           min(x) < max(x) AS varies
    FROM (UNPIVOT members ON COLUMNS(* EXCLUDE (cohort, target)) INTO NAME feature VALUE x)
    WHERE isfinite(x) GROUP BY cohort, feature, target
),
scores AS (
    SELECT cohort, feature,
           product(n) / sum(n) * (max(mean) - min(mean)) ** 2 / (sum(squares) / (sum(n) - 2)) AS f
    FROM classes GROUP BY cohort, feature HAVING count(*) = 2 AND bool_or(varies)
),
best AS (
    SELECT *,
           row_number() OVER (PARTITION BY cohort ORDER BY round(f, 6) DESC, feature)::INT AS place
    FROM scores QUALIFY place <= 50
)
SELECT feature,
       max(f) FILTER (cohort = 'full_history') AS full_history_f,
       max(f) FILTER (cohort = 'no_history') AS no_history_f,
       max(place) FILTER (cohort = 'full_history') AS full_history_rank,
       max(place) FILTER (cohort = 'no_history') AS no_history_rank,
       if(count(*) = 2, 'both', max(cohort)) AS selected_in
FROM best GROUP BY feature

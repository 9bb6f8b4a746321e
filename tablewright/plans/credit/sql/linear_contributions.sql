WITH filled AS (
    SELECT sk_id_curr, target, coalesce(COLUMNS('^ext_source_'), 0.5) FROM {{finite applications}}
),
terms AS (
    SELECT sk_id_curr, feature, feature_value, if(feature = 'ext_source_1', -2, -2.5) AS weight,
           avg(feature_value) FILTER (target IN (0, 1)) OVER (PARTITION BY feature) AS mean,
           weight * (feature_value - mean) AS contribution
    FROM (UNPIVOT filled ON COLUMNS('^ext_source_') INTO NAME feature VALUE feature_value)
)
SELECT sk_id_curr, feature, feature_value, contribution,
       3.5 + sum(weight * mean) OVER (PARTITION BY sk_id_curr) AS base_value,
       avg(abs(contribution)) OVER (PARTITION BY feature) AS mean_abs_contribution
FROM terms WHERE mean IS NOT NULL

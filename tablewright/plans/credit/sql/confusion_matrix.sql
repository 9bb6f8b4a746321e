WITH cells AS (
    SELECT 'ext_source_' || (cell // 12 + 1) AS model,
           (47 + cell // 4 % 3 * 3)::INT AS threshold_pct,
           (cell // 2 % 2)::INT AS target, (cell % 2)::INT AS predicted
    FROM range(36) AS numbers (cell)
),
decisions AS (
    SELECT *, (round(1 - score, 9) > threshold_pct / 100)::INT AS predicted
    FROM (SELECT *, unnest([47, 50, 53]) AS threshold_pct FROM {{labelled_scores}})
)
SELECT model, threshold_pct, target, predicted, count(score) AS row_count,
       row_count / greatest(1, sum(row_count) OVER (PARTITION BY model, threshold_pct))
           AS share_of_all,
       row_count / greatest(1, sum(row_count) OVER (PARTITION BY model, threshold_pct, target))
           AS share_of_true,
       row_count / greatest(1, sum(row_count) OVER (PARTITION BY model, threshold_pct, predicted))
           AS share_of_predicted
FROM cells LEFT JOIN decisions USING (model, threshold_pct, target, predicted)
GROUP BY model, threshold_pct, target, predicted

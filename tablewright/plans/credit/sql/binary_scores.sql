WITH risks AS (SELECT model, target, 1 - score AS risk FROM {{labelled_scores}}),
ranked AS (
    SELECT *, (risk > 0.5)::INT AS flagged,
           rank() OVER (PARTITION BY model ORDER BY risk)
               + (count(*) OVER (PARTITION BY model, risk) - 1) / 2 AS mean_rank,
           avg(target) OVER (PARTITION BY model ORDER BY risk DESC) AS precision_here
    FROM risks
),
totals AS (
    SELECT model, count(target) AS n, sum(target) AS positives, sum(flagged) AS flags,
           sum(target * flagged) AS hits, sum(target * mean_rank) AS rank_sum,
           sum(target * precision_here) AS precision_sum,
           nullif(positives * (n - positives), 0) AS pairs
    FROM (SELECT 'ext_source_' || unnest([1, 2, 3]) AS model) LEFT JOIN ranked USING (model)
    GROUP BY model
)
SELECT model, n AS row_count,
       coalesce(hits / nullif(flags, 0), 0) AS precision_score,
       coalesce(hits / nullif(positives, 0), 0) AS recall_score,
       coalesce(2 * hits / nullif(flags + positives, 0), 0) AS f1_score,
       if(pairs > 0, (recall_score + 1 - (flags - hits) / (n - positives)) / 2, NULL)
           AS balanced_accuracy,
       (rank_sum - positives * (positives + 1) / 2) / pairs AS roc_auc,
       if(pairs > 0, precision_sum / positives, NULL) AS average_precision
FROM totals

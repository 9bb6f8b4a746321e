SELECT model, score,
       sum(sum(target)) OVER flagged::BIGINT AS true_positives,
       sum(sum(1 - target)) OVER flagged::BIGINT AS false_positives,
       true_positives / nullif(sum(sum(target)) OVER (PARTITION BY model), 0) AS tpr,
       false_positives / nullif(sum(sum(1 - target)) OVER (PARTITION BY model), 0) AS fpr,
       true_positives / (true_positives + false_positives) AS precision_score
FROM {{labelled_scores}}
GROUP BY model, score
WINDOW flagged AS (PARTITION BY model ORDER BY score)

WITH kernels AS (
    SELECT model, target, score,
           stddev_samp(score) OVER own * pow(count(*) OVER own, -0.2) AS h
    FROM {{labelled_scores}}
    WINDOW own AS (PARTITION BY model, target)
    QUALIFY min(score) OVER own < max(score) OVER own
)
SELECT model AS feature, target, grid_no::INT AS grid_no, grid_no / 100 AS x, max(h) AS bandwidth,
       avg(exp(-pow((grid_no / 100 - score) / h, 2) / 2)) / (max(h) * sqrt(2 * pi())) AS density
FROM (SELECT *, unnest(range(101)) AS grid_no FROM kernels)
GROUP BY model, target, grid_no

WITH cells AS {{application_cells}},
levelled AS (
    SELECT feature, target,
           if(kind = 'VARCHAR', text,
              (10 * (rank() OVER (PARTITION BY feature ORDER BY number) - 1)
               // count(*) OVER (PARTITION BY feature))::VARCHAR) AS level
    FROM cells
    WHERE target IN (0, 1) AND if(kind = 'VARCHAR', text IS NOT NULL, isfinite(number))
),
joint AS (
    SELECT feature, level, count(*) AS n, n / sum(n) OVER (PARTITION BY feature) AS p,
           sum(n) OVER (PARTITION BY feature, level)
               / sum(n) OVER (PARTITION BY feature) AS p_level,
           sum(n) OVER (PARTITION BY feature, target)
               / sum(n) OVER (PARTITION BY feature) AS p_target
    FROM levelled GROUP BY feature, level, target
)
SELECT feature, coalesce(sum(n), 0)::BIGINT AS row_count, count(DISTINCT level) AS level_count,
       sum(p * ln(p / (p_level * p_target))) AS mutual_info
FROM (SELECT DISTINCT feature FROM cells) LEFT JOIN joint USING (feature)
GROUP BY feature

WITH features AS (
    SELECT column_name AS feature, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE applications)
    WHERE column_name NOT IN ('sk_id_curr', 'target')
), placed AS (
    SELECT feature, target,
           dense_rank() OVER (
               PARTITION BY feature
               ORDER BY if(is_text, value, NULL), if(is_text, NULL, try_cast(value AS DOUBLE))
           ) AS place,
           count(*) OVER (PARTITION BY feature, target) AS class_rows
    FROM (
        UNPIVOT (
            SELECT target, COLUMNS(* EXCLUDE (sk_id_curr, target))::VARCHAR
            FROM {{finite applications}}
            WHERE target IN (0, 1)
        ) ON COLUMNS(* EXCLUDE (target)) INTO NAME feature VALUE value
    ) JOIN features USING (feature)
), cells AS (
    SELECT *, count(*) AS n FROM placed WHERE class_rows > 1 GROUP BY ALL
), balls AS (
    SELECT a.*, abs(a.place - b.place) AS radius,
           sum(if(a.target = b.target, b.n, 0)) OVER nearer - 1 AS own,
           sum(b.n) OVER nearer - 1 AS everyone
    FROM cells a JOIN cells b USING (feature)
    WINDOW nearer AS (PARTITION BY feature, a.target, a.place ORDER BY abs(a.place - b.place))
), smallest AS (
    SELECT feature, n, class_rows, min(own) AS own, min(everyone) AS everyone,
           sum(n) OVER (PARTITION BY feature) AS all_rows
    FROM balls
    WHERE own >= least(3, class_rows - 1)
    GROUP BY feature, target, place, n, class_rows
), digamma AS (
    -- Up to a constant, which cancels.
    SELECT k, sum(1 / k) OVER (ORDER BY k) - 1 / k AS psi
    FROM (SELECT row_number() OVER () AS k FROM applications)
), scores AS (
    SELECT feature, sum(n) AS row_count,
           greatest(sum(n * (w.psi - c.psi + o.psi - e.psi)) / sum(n), 0) AS mutual_info
    FROM smallest
    JOIN digamma w ON w.k = all_rows
    JOIN digamma c ON c.k = class_rows
    JOIN digamma o ON o.k = own
    JOIN digamma e ON e.k = everyone
    GROUP BY feature
)
SELECT feature, coalesce(row_count, 0)::BIGINT AS row_count, mutual_info
FROM features LEFT JOIN scores USING (feature)

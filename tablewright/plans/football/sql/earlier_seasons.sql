-- Each season of a country with the five before it; steps_back is 1 for the one just before.
WITH seasons AS (
    SELECT country, season,
           list(season) OVER (PARTITION BY country ORDER BY season DESC
                              ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS before
    FROM (SELECT DISTINCT country, season FROM football_matches)
)
SELECT country, season, unnest(before) AS earlier, generate_subscripts(before, 1) AS steps_back
FROM seasons

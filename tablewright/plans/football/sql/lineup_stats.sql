WITH sides AS (
    SELECT match_api_id, season, true AS at_home,
           list_value(*COLUMNS('^home_player_'), NULL) AS slots
    FROM football_matches
    UNION ALL
    SELECT match_api_id, season, false, list_value(*COLUMNS('^away_player_'), NULL)
    FROM football_matches
),
players AS (
    SELECT DISTINCT match_api_id, season, at_home,
           unnest(slots[:list_position(slots, NULL)]) AS player_api_id
    FROM sides
)
SELECT match_api_id,
       avg(COLUMNS('^(age_season|overall_rating|ball_control)$')) FILTER (at_home) AS "home_\0",
       max(gk_handling) FILTER (at_home) AS home_gk_handling,
       avg(COLUMNS('^(age_season|overall_rating|ball_control)$')) FILTER (NOT at_home) AS "away_\0",
       max(gk_handling) FILTER (NOT at_home) AS away_gk_handling
FROM players LEFT JOIN {{finite player_seasons}} USING (player_api_id, season)
GROUP BY match_api_id

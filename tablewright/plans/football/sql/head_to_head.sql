WITH fixtures AS (
    SELECT calendar.country, calendar.season, home_team_api_id AS host, away_team_api_id AS guest,
           count(*) AS n, avg(home_team_goal) AS host_goals, avg(away_team_goal) AS guest_goals
    FROM {{earlier_seasons}} AS calendar
    JOIN football_matches AS past ON (past.country, past.season) = (calendar.country, earlier)
    GROUP BY ALL
)
SELECT match_api_id, coalesce(same.n, 0) AS same_fixtures,
       coalesce(swapped.n, 0) AS reverse_fixtures,
       (same.host_goals + swapped.guest_goals) / 2 AS home_team_goals_pairing,
       (same.guest_goals + swapped.host_goals) / 2 AS away_team_goals_pairing
FROM football_matches AS m
LEFT JOIN fixtures AS same
    ON (same.country, same.season, same.host, same.guest)
     = (m.country, m.season, home_team_api_id, away_team_api_id)
LEFT JOIN fixtures AS swapped
    ON (swapped.country, swapped.season, swapped.guest, swapped.host)
     = (m.country, m.season, home_team_api_id, away_team_api_id)

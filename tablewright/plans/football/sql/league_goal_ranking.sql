SELECT country, league, count(*) AS match_count, count(DISTINCT season) AS season_count,
       len(list_distinct(list(home_team_api_id) || list(away_team_api_id))) AS team_count,
       sum(home_team_goal + away_team_goal)::BIGINT AS goals,
       goals / match_count AS goals_per_match,
       avg(home_team_goal) AS home_goals_per_match, avg(away_team_goal) AS away_goals_per_match,
       rank() OVER (ORDER BY goals_per_match DESC)::INT AS goal_rank
FROM football_matches GROUP BY country, league

WITH calls AS (
    SELECT ['Loss', 'Draw', 'Win'][sign(home_team_goal - away_team_goal) + 2] AS truth,
           CASE least(odds_home, odds_draw, odds_away)
                WHEN odds_home THEN 'Win' WHEN odds_draw THEN 'Draw' ELSE 'Loss' END AS favourite
    FROM {{finite football_matches}} WHERE odds_home > 0 AND odds_draw > 0 AND odds_away > 0
),
tallies AS (
    SELECT label, (SELECT count(*) FROM calls WHERE truth = label) AS support,
           (SELECT count(*) FROM calls WHERE favourite = label) AS called,
           (SELECT count(*) FROM calls WHERE truth = label AND favourite = label) AS hits
    FROM (SELECT unnest(['Win', 'Draw', 'Loss']) AS label)
),
scores AS (
    SELECT coalesce(label, 'micro') AS label, sum(support)::BIGINT AS support,
           sum(hits) / greatest(sum(called), 1) AS precision_score,
           sum(hits) / greatest(sum(support), 1) AS recall_score,
           2 * sum(hits) / greatest(sum(called + support), 1) AS f1_score
    FROM tallies GROUP BY ROLLUP (label)
)
SELECT * FROM scores
UNION ALL
SELECT 'macro', sum(support)::BIGINT, avg(COLUMNS('_score$')) FROM scores WHERE label <> 'micro'
UNION ALL
SELECT 'weighted', sum(support)::BIGINT,
       sum(support * COLUMNS('_score$')) / greatest(sum(support), 1)
FROM scores WHERE label <> 'micro'

SELECT feature, text AS level, target, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY feature, text) AS share_in_level,
       sum(count(*)) OVER (PARTITION BY feature, text) / sum(count(*)) OVER (PARTITION BY feature)
           AS level_share
FROM {{application_cells}}
WHERE kind = 'VARCHAR' AND text IS NOT NULL AND target IS NOT NULL
GROUP BY feature, text, target

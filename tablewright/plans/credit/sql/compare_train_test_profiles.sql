WITH cells AS (SELECT *, target IS NOT NULL AS in_train FROM {{application_cells}}),
gaps AS (
    SELECT feature, kind = 'VARCHAR' AS is_text,
           avg(if(text IS NULL OR isnan(number), 100, 0)) FILTER (in_train) AS train_missing_pct,
           avg(if(text IS NULL OR isnan(number), 100, 0)) FILTER (NOT in_train) AS test_missing_pct
    FROM cells GROUP BY feature, kind
),
levels AS (
    SELECT feature, text, count(*) FILTER (in_train) AS train,
           count(*) FILTER (NOT in_train) AS test
    FROM cells WHERE kind = 'VARCHAR' AND text IS NOT NULL GROUP BY feature, text
)
SELECT feature AS column_name, train_missing_pct, test_missing_pct,
       first(text ORDER BY train DESC, text) FILTER (train > 0) AS train_top,
       first(text ORDER BY test DESC, text) FILTER (test > 0) AS test_top,
       if(is_text, count(*) FILTER (train > 0 AND test > 0), NULL) AS shared_levels,
       if(is_text, count(*) FILTER (test = 0), NULL) AS train_only_levels,
       if(is_text, count(*) FILTER (train = 0), NULL) AS test_only_levels
FROM gaps LEFT JOIN levels USING (feature)
GROUP BY feature, is_text, train_missing_pct, test_missing_pct

-- Each finite outside score of an application with a known outcome.
SELECT model, target, score
FROM (UNPIVOT applications ON COLUMNS('^ext_source_') INTO NAME model VALUE score)
WHERE target IN (0, 1) AND isfinite(score)

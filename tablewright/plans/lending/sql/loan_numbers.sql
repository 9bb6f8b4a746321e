-- Every numeric cell of the granted loans; one that is not finite is null.
WITH cells AS (
    SELECT id, {kind: typeof(COLUMNS(* EXCLUDE (id))),
                x: try_cast(COLUMNS(* EXCLUDE (id)) AS DOUBLE)}
    FROM accepted_loans
)
SELECT id, feature, if(isfinite(cell.x), cell.x, NULL) AS x
FROM (UNPIVOT cells ON COLUMNS(* EXCLUDE (id)) INTO NAME feature VALUE cell)
WHERE cell.kind <> 'VARCHAR'

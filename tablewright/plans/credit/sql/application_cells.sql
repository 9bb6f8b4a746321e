-- Every cell of the applications except key and outcome, as text, with its type.
WITH cells AS (
    SELECT target, {kind: typeof(COLUMNS(* EXCLUDE (sk_id_curr, target))),
                    text: COLUMNS(* EXCLUDE (sk_id_curr, target))::VARCHAR}
    FROM applications
)
SELECT target, feature, cell.kind, cell.text,
       if(cell.kind = 'VARCHAR', NULL, try_cast(cell.text AS DOUBLE)) AS number
FROM (UNPIVOT cells ON COLUMNS(* EXCLUDE (target)) INTO NAME feature VALUE cell)

SELECT id, feature, level, dense_rank() OVER (PARTITION BY feature ORDER BY level) - 1 AS code
FROM (UNPIVOT accepted_loans ON sub_grade, addr_state, zip_code, emp_title
      INTO NAME feature VALUE level)

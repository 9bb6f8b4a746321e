SELECT 'rejected' AS app_status, NULL::VARCHAR AS id, * FROM {{clean_rejected_loans}}
UNION ALL
SELECT 'accepted', id, loan_amnt, fico_range_high,
       zip_code, addr_state, emp_length, issue_d_year, dti
FROM {{clean_accepted_loans}}

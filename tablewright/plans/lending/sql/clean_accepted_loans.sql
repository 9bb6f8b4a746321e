SELECT id, loan_amnt, int_rate, annual_inc, dti, fico_range_high, term, grade, sub_grade,
       emp_length, home_ownership, verification_status, purpose, zip_code, addr_state, loan_status,
       CASE WHEN loan_status = 'Does not meet the credit policy. Status:Fully Paid'
                THEN 'Fully Paid'
            WHEN loan_status IN ('Does not meet the credit policy. Status:Charged Off', 'Default')
                THEN 'Charged Off'
            WHEN loan_status IN ('In Grace Period', 'Late (16-30 days)', 'Late (31-120 days)')
                THEN 'Delayed'
            ELSE loan_status END AS loan_status_simple,
       try_cast(regexp_extract(
           COLUMNS('^(issue_d|earliest_cr_line)$'),
           '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-([0-9]{4})$', 2
       ) AS INT) AS "\0_year"
FROM {{finite accepted_loans}}
WHERE loan_amnt IS NOT NULL AND application_type = 'Individual'

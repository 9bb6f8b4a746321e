WITH applied AS (
    SELECT true AS accepted,
           try_strptime(regexp_extract(issue_d, '^[A-Z][a-z]{2}-[0-9]{4}$'), '%b-%Y')::DATE AS day
    FROM {{finite accepted_loans}}
    WHERE loan_amnt IS NOT NULL
    UNION ALL
    SELECT false, try_cast(regexp_extract(application_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)
    FROM (SELECT DISTINCT * FROM {{finite rejected_loans}})
)
SELECT year(day)::INT AS year, month(day)::INT AS month,
       count(*) FILTER (accepted) AS accepted_count,
       count(*) FILTER (NOT accepted) AS rejected_count,
       accepted_count / count(*) AS acceptance_rate
FROM applied
GROUP BY 1, 2

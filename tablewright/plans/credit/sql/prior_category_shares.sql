WITH tidy AS (
    SELECT sk_id_curr, count(*) OVER (PARTITION BY sk_id_curr) AS all_applications,
           weekday_appr_process_start, name_contract_status, name_client_type, name_portfolio,
           name_product_type, name_yield_group,
           replace(name_contract_type, ' ', '_') AS name_contract_type,
           replace(name_payment_type, ' ', '_') AS name_payment_type,
           replace(coalesce(name_type_suite, 'NA'), ' ', '_') AS name_type_suite
    FROM previous_application
)
SELECT sk_id_curr, feature, level, count(*) AS application_count,
       count(*) / all_applications AS share
FROM (UNPIVOT tidy ON COLUMNS('^(name|weekday)_') INTO NAME feature VALUE level)
GROUP BY sk_id_curr, feature, level, all_applications

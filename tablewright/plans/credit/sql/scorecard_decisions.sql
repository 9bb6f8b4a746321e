SELECT sk_id_curr, cohort,
       round(1 / (1 + exp(2 * coalesce(ext_source_1, 0.5) + 2.5 * coalesce(ext_source_2, 0.5)
                          + 2.5 * coalesce(ext_source_3, 0.5) - 3.5)), 3)
           AS payment_issue_probability,
       CASE cohort WHEN 'full_history' THEN 0.53 WHEN 'no_history' THEN 0.47 END::DOUBLE
           AS best_threshold,
       CASE payment_issue_probability > best_threshold
            WHEN true THEN 'Payment Issues' WHEN false THEN 'No Payment Issues' END
           AS result_for_threshold
FROM {{finite applications}} JOIN {{history_cohorts}} USING (sk_id_curr)

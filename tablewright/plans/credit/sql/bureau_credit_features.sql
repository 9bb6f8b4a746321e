WITH terms AS (
    SELECT *, amt_credit_sum_debt AS debt, amt_credit_sum_limit AS credit_limit,
           if(days_credit_enddate < -10950, greatest(days_credit_enddate, days_enddate_fact),
              days_credit_enddate) AS planned_end,
           if(days_enddate_fact < -10950, greatest(days_credit_enddate, days_enddate_fact),
              days_enddate_fact) AS actual_end,
           round((planned_end - days_credit) * 12 / 365, 1) AS planned,
           round((actual_end - days_credit) * 12 / 365, 1) AS actual,
           debt / nullif(planned, 0) AS plain
    FROM {{finite bureau}}
)
SELECT sk_id_bureau, sk_id_curr,
       planned_end AS days_credit_enddate_mod,
       actual_end AS days_enddate_fact_mod,
       planned AS term_planned_months,
       actual AS term_actual_months,
       coalesce(planned - actual, 0) AS term_change_months,
       plain AS amt_annuity_plain,
       (amt_annuity - plain) / nullif(plain, 0) AS int_rate,
       amt_annuity / nullif(debt, 0) AS amt_annuity_credit_ratio,
       (credit_limit - debt) / nullif(planned, 0) AS amt_credit_sum_debt_limit,
       debt / nullif(credit_limit, 0) AS amt_credit_debt_limit_ratio,
       debt / nullif(amt_credit_sum, 0) AS amt_credit_debt_sum_ratio,
       if(cnt_credit_prolong = 0, 0, 1) AS cnt_credit_prolong_bin,
       if(credit_day_overdue > 0, least(5, (credit_day_overdue + 29) // 30), credit_day_overdue)
           AS credit_day_overdue_cat,
       if(credit_currency = 'currency 1', 1, 0) AS currency_1
FROM terms

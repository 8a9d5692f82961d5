SELECT issue_month, count(*) AS loan_count,
       sum(COLUMNS('^(loan_amount)_(usd|aud)$')) AS 'total_\1_\2',
       sum(COLUMNS('^(estimated_revenue)_(usd|aud)$')) AS 'total_\1_\2',
       sum(COLUMNS('^(estimated_risk_amount)_(usd|aud)$')) AS 'total_\1_\2',
       avg(usd_to_aud) AS avg_applied_usd_to_aud,
       count(*) FILTER (fx_match_status = 'ACTUAL_RBA_RATE_USED') AS actual_rba_rate_used_count,
       loan_count - actual_rba_rate_used_count AS missing_exchange_rate_count,
       count(*) FILTER (default_flag = 1) AS bad_loan_count, count(*) FILTER (default_flag = 0) AS good_loan_count,
       avg(debt_to_income_ratio) AS avg_dti
FROM ${loans_in_aud}
GROUP BY issue_month

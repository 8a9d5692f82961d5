SELECT changed_at::DATE AS change_date, source_system, count(*) AS received, count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (default_flag = 1) AS bad_updates,
       count(DISTINCT update_id) FILTER (rate_month IS NULL) AS missing_rate_updates
FROM loan_updates LEFT JOIN ${fx_monthly_rate} ON issue_month = rate_month
GROUP BY ALL

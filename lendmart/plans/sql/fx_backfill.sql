WITH late AS ${late_daily_rates}
SELECT loan_key, issue_month, COLUMNS('aud'), fx_match_status
FROM (WITH fx_daily AS (FROM late) FROM ${loans_in_aud})
WHERE usd_to_aud IS NOT NULL

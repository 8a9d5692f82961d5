SELECT rate_date, last(aud_to_usd ORDER BY sheet_id, row_idx) AS aud_to_usd
FROM ${sheet_to_wide}
WHERE aud_to_usd > 0 AND date_trunc('month', rate_date) NOT IN (SELECT date_trunc('month', rate_date) FROM fx_daily)
GROUP BY rate_date

SELECT loans.*, aud_to_usd, usd_to_aud,
       (loan_amount_usd::DECIMAL(19, 2) * usd_to_aud)::DECIMAL(37, 12) AS loan_amount_aud,
       (estimated_revenue_usd::DECIMAL(19, 2) * usd_to_aud)::DECIMAL(37, 12) AS estimated_revenue_aud,
       (estimated_risk_amount_usd::DECIMAL(19, 2) * usd_to_aud)::DECIMAL(37, 12) AS estimated_risk_amount_aud,
       if(rate_month IS NULL, 'MISSING_EXCHANGE_RATE', 'ACTUAL_RBA_RATE_USED') AS fx_match_status
FROM loans LEFT JOIN ${fx_monthly_rate} ON issue_month = rate_month

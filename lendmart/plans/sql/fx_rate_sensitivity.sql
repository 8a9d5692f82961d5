WITH quotes AS (
    SELECT date_trunc('month', rate_date)::DATE AS issue_month,
           list(aud_to_usd::DOUBLE ORDER BY rate_date, aud_to_usd) AS days
    FROM fx_daily
    WHERE aud_to_usd > 0
    GROUP BY ALL
)
SELECT issue_month, total_loan_amount_usd, total_loan_amount_aud,
       total_loan_amount_usd / list_max(days) AS aud_at_highest_quote,
       total_loan_amount_usd / list_min(days) AS aud_at_lowest_quote,
       total_loan_amount_usd / days[-1] AS aud_at_last_quote
FROM ${portfolio_monthly} JOIN quotes USING (issue_month)

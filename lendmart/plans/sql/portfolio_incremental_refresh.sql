WITH merged AS ${merged_loans},
touched AS (
    SELECT issue_month FROM loans SEMI JOIN loan_updates USING (loan_key)
    UNION SELECT issue_month FROM ${latest_updates}
)
SELECT mart.*, EXISTS (FROM touched WHERE touched.issue_month IS NOT DISTINCT FROM mart.issue_month) AS refreshed,
       earlier.loan_count AS previous_loan_count, earlier.total_loan_amount_usd AS previous_loan_amount_usd
FROM (WITH loans AS (FROM merged) FROM ${portfolio_monthly}) AS mart
LEFT JOIN ${portfolio_monthly} AS earlier ON earlier.issue_month IS NOT DISTINCT FROM mart.issue_month

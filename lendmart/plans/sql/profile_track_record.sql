SELECT loan_key, COLUMNS('^prior_|^previous_')
FROM loans LEFT JOIN (
    SELECT loan_key, count(*) OVER earlier AS prior_loans,
           coalesce(sum(loan_amount_usd) OVER earlier, 0) AS prior_amount_usd,
           avg(default_flag) FILTER (default_flag IN (0, 1)) OVER earlier AS prior_bad_rate,
           max(issue_month) OVER earlier AS previous_issue_month
    FROM loans
    WHERE borrower_profile_key IS NOT NULL AND issue_month IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY borrower_profile_key ORDER BY issue_month
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
) USING (loan_key)

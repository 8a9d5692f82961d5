SELECT * EXCLUDE (period_month)
FROM ${portfolio_monthly} LEFT JOIN ${macro_context_monthly} ON issue_month = period_month

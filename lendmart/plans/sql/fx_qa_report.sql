SELECT *
FROM (SELECT count(*) AS rate_rows, min(rate_date) AS first_rate_date, max(rate_date) AS last_rate_date FROM fx_daily),
(
    SELECT count(*) AS loan_count, count(*) FILTER (found) AS matched_loans, count(*) FILTER (NOT found) AS missing_loans,
           min(issue_month) AS first_issue_month, max(issue_month) AS last_issue_month,
           min(issue_month) FILTER (found) AS first_matched_month, max(issue_month) FILTER (found) AS last_matched_month,
           sum(COLUMNS('^loan_amount_(usd|aud)$')) AS 'total_\0'
    FROM (SELECT *, fx_match_status = 'ACTUAL_RBA_RATE_USED' AS found FROM ${loans_in_aud})
)

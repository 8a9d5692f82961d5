SELECT rows_before, rows_after, keys_after, rows_before = rows_after AND rows_after = keys_after AS grain_kept,
       null_months, mid_month_loans, null_months = 0 AND mid_month_loans = 0 AS months_valid
FROM (
    SELECT count(*) AS rows_before, count(*) - count(issue_month) AS null_months,
           count(*) FILTER (day(issue_month) > 1) AS mid_month_loans
    FROM loans
), (SELECT count(*) AS rows_after, count(DISTINCT loan_key) AS keys_after FROM ${loans_in_aud})

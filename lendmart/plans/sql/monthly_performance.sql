SELECT issue_month, count(*) AS loan_count, avg(default_flag) FILTER (default_flag IN (0, 1)) AS bad_rate
FROM loans
WHERE day(issue_month) = 1
GROUP BY issue_month

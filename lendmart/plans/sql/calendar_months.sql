SELECT month, count(loan_key) AS loan_count, sum(loan_amount_usd) AS amount,
       count(*) FILTER (default_flag = 1) AS bad, count(*) FILTER (default_flag IN (0, 1)) AS resolved
FROM (
    SELECT unnest(generate_series(date_trunc('month', min(issue_month)), max(issue_month), INTERVAL 1 MONTH))::DATE
           AS month
    FROM loans
) LEFT JOIN loans ON date_trunc('month', issue_month) = month
GROUP BY month

SELECT year(u.issue_month)::INTEGER AS issue_year,
       CASE WHEN l.loan_key IS NULL THEN 'absent' WHEN l.default_flag = 1 THEN 'bad'
            WHEN l.default_flag = 0 THEN 'good' ELSE 'unresolved' END AS outcome_before,
       CASE u.default_flag WHEN 1 THEN 'bad' WHEN 0 THEN 'good' ELSE 'unresolved' END AS outcome_after,
       count(*) AS loan_count, sum(l.loan_amount_usd) AS amount_before_usd, sum(u.loan_amount_usd) AS amount_after_usd
FROM ${latest_updates} u LEFT JOIN loans l ON u.loan_key = l.loan_key
GROUP BY ALL

WITH RECURSIVE cells AS (
    SELECT year(issue_month)::INTEGER AS issue_year,
           [loan_purpose_key, (fico_score >= 680)::INTEGER + (fico_score >= 720)::INTEGER,
            (debt_to_income_ratio >= 15)::INTEGER + (debt_to_income_ratio >= 25)::INTEGER] AS classes,
           count(*) AS n, sum(default_flag) AS bad
    FROM loans
    WHERE default_flag IN (0, 1)
      AND COLUMNS(['issue_month', 'loan_purpose_key', 'fico_score', 'debt_to_income_ratio']) IS NOT NULL
    GROUP BY ALL
),
raked AS (
    SELECT *, 0 AS step, 1::DOUBLE AS weight FROM cells
    UNION ALL
    SELECT issue_year, classes, n, bad, step + 1,
           weight * sum(n) OVER (PARTITION BY classes[step % 3 + 1]) / sum(n) OVER ()
           * sum(n) OVER (PARTITION BY issue_year) / sum(weight * n) OVER (PARTITION BY issue_year, classes[step % 3 + 1])
    FROM raked
    WHERE step < 75
)
SELECT issue_year, sum(n)::BIGINT AS loan_count, sum(bad) / sum(n) AS bad_rate,
       sum(weight * bad) / sum(weight * n) AS adjusted_bad_rate,
       sum(weight * n) ** 2 / sum(weight * weight * n) AS effective_loans
FROM raked
WHERE step = 75
GROUP BY issue_year

WITH scores AS (
    SELECT year(issue_month)::INTEGER AS issue_year, fico_score,
           count(*) FILTER (default_flag = 1) AS bad, count(*) FILTER (default_flag = 0) AS good
    FROM loans
    WHERE issue_month IS NOT NULL AND fico_score BETWEEN 300 AND 850 AND default_flag IN (0, 1)
    GROUP BY ALL
),
compared AS (
    SELECT issue_year, s.fico_score, s.bad, s.good,
           sum(s.bad * o.good * (sign(o.fico_score - s.fico_score) + 1) / 2) AS wins,
           sum(o.bad) FILTER (o.fico_score <= s.fico_score) / nullif(sum(o.bad), 0)
           - sum(o.good) FILTER (o.fico_score <= s.fico_score) / nullif(sum(o.good), 0) AS gap
    FROM scores s JOIN scores o USING (issue_year)
    GROUP BY ALL
)
SELECT issue_year, sum(bad)::BIGINT AS bad_loans, sum(good)::BIGINT AS good_loans,
       sum(wins) / nullif(bad_loans * good_loans, 0) AS auc, max(abs(gap)) AS ks
FROM compared
GROUP BY issue_year

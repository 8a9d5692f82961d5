WITH exposures AS (
    SELECT year(issue_month)::INTEGER AS issue_year, borrower_profile_key, sum(loan_amount_usd) AS exposure
    FROM loans
    WHERE issue_month IS NOT NULL AND borrower_profile_key IS NOT NULL AND loan_amount_usd > 0
    GROUP BY ALL
),
ranked AS (
    SELECT *, exposure / sum(exposure) OVER years AS share, count(*) OVER years AS n,
           row_number() OVER (years ORDER BY exposure DESC, borrower_profile_key) AS place
    FROM exposures
    WINDOW years AS (PARTITION BY issue_year)
)
SELECT issue_year, n AS profiles, sum(exposure) AS total_amount_usd,
       arg_min(borrower_profile_key, place) AS top_profile_key, max(share) AS top_share,
       sum(share) FILTER (place <= 10) AS top10_share, sum(share * share) AS hhi,
       sum(exposure * (n + 1 - 2 * place)) / (n * sum(exposure)) AS gini
FROM ranked
GROUP BY issue_year, n

WITH banded AS (
    SELECT year(issue_month)::INTEGER AS year,
           unnest(['fico_score', 'debt_to_income_ratio', 'loan_amount_usd', 'annual_income_usd']) AS trait,
           unnest([if(fico_score BETWEEN 300 AND 850, fico_score // 20, NULL),
                   if(debt_to_income_ratio BETWEEN 0 AND 100, floor(debt_to_income_ratio)::BIGINT // 10, NULL),
                   if(loan_amount_usd > 0, least(floor(loan_amount_usd)::BIGINT // 5000, 8), NULL),
                   if(annual_income_usd > 0, least(floor(annual_income_usd)::BIGINT // 25000, 8), NULL)]) AS band
    FROM loans
),
bands AS (
    SELECT issue_year, trait, count(*) FILTER (year = issue_year) AS now, count(*) FILTER (year < issue_year) AS earlier
    FROM (SELECT DISTINCT year AS issue_year FROM banded) JOIN banded ON year BETWEEN issue_year - 1 AND issue_year
    GROUP BY issue_year, trait, band
),
shares AS (
    SELECT *, (2 * now + 1) / sum(2 * now + 1) OVER own AS p, (2 * earlier + 1) / sum(2 * earlier + 1) OVER own AS q
    FROM bands
    WINDOW own AS (PARTITION BY issue_year, trait)
)
SELECT issue_year, trait, sum(now)::BIGINT AS loan_count, sum(earlier)::BIGINT AS previous_loan_count,
       sum((p - q) * ln(p / q)) AS stability_index
FROM shares
GROUP BY ALL
HAVING previous_loan_count > 0

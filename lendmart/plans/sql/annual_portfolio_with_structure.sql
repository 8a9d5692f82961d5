WITH years AS (
    SELECT year(issue_month)::INTEGER AS issue_year, count(*) AS loan_count,
           sum(COLUMNS('^loan_amount_(usd|aud)$')) AS 'total_\0',
           avg(default_flag) FILTER (default_flag IN (0, 1)) AS bad_rate
    FROM ${loans_in_aud}
    WHERE issue_month IS NOT NULL
    GROUP BY issue_year
),
industries AS (
    SELECT period_year, industry_code, max(obs_value) FILTER (innovation_status_code = 'ALL') AS total,
           max(obs_value) FILTER (innovation_status_code = 'Y') AS innovating
    FROM ${dim_business_structure}
    WHERE region_label = 'Australia' AND measure_label = 'Number of businesses' AND employment_size_code = 'ALL'
      AND industry_code IS NOT NULL
    GROUP BY ALL
    HAVING total IS NOT NULL AND innovating IS NOT NULL
)
SELECT years.*, count(industry_code) AS industries, sum(total) AS businesses, sum(innovating) AS innovating_businesses
FROM years LEFT JOIN industries ON issue_year = period_year
GROUP BY ALL

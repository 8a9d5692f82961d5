WITH weights AS (
    SELECT region_code, industry_code, period_year, max(obs_value)::DOUBLE AS weight
    FROM ${dim_business_structure}
    WHERE measure_label = 'Number of businesses' AND employment_size_code = 'ALL' AND innovation_status_code = 'ALL'
      AND obs_value > 0 AND period_year IS NOT NULL
    GROUP BY ALL
)
SELECT i.region_code, month AS period_month, count(*) AS industries, avg(value) AS plain_index,
       count(weight) AS weighted_industries, sum(value * weight) / sum(weight) AS weighted_index
FROM ${industry_means} i
ASOF LEFT JOIN weights w
     ON i.region_code = w.region_code AND i.industry_code = w.industry_code AND year(month) >= period_year
WHERE measure_label = 'Business Turnover Index'
GROUP BY ALL

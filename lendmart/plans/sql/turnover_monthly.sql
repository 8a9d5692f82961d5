SELECT CASE WHEN months BETWEEN 12 AND 119999 THEN make_date(months // 12, months % 12 + 1, 1) END AS period_month,
       avg(obs_value) FILTER (measure_label = 'Business Turnover Index') AS business_turnover_index,
       avg(obs_value) FILTER (measure_label = 'Business Turnover Percentage Change') AS business_turnover_pct_change
FROM (
    SELECT period_year::BIGINT * 12 + period_month - 1 AS months, measure_label, obs_value
    FROM ${dim_business_turnover}
    WHERE region_label = 'Australia' AND adjustment_type_label = 'Seasonally Adjusted' AND freq_code = 'M'
)
GROUP BY ALL

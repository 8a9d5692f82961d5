SELECT measure_label, region_code, industry_code, month, avg(obs_value) AS value
FROM ${monthly_observations}
WHERE dataset = 'business_turnover' AND adjustment_type_label = 'Seasonally Adjusted'
  AND region_code IS NOT NULL AND industry_code IS NOT NULL
GROUP BY ALL

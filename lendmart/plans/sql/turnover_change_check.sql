WITH months AS (
    SELECT region_code, industry_code, price_adjustment_code, adjustment_type_code, month,
           [region_code, industry_code, price_adjustment_code, adjustment_type_code] AS codes,
           max(obs_value) FILTER (measure_label = 'Business Turnover Index') AS level,
           max(obs_value) FILTER (measure_label = 'Business Turnover Percentage Change') AS published_change
    FROM ${monthly_observations}
    WHERE dataset = 'business_turnover'
    GROUP BY ALL
)
SELECT m.region_code, m.industry_code, m.price_adjustment_code, m.adjustment_type_code, m.month AS period_month,
       m.published_change, 100 * (m.level - p.level)::DOUBLE / p.level::DOUBLE AS implied_change
FROM months m JOIN months p ON m.codes IS NOT DISTINCT FROM p.codes AND m.month = p.month + INTERVAL 1 MONTH
WHERE p.level > 0 AND abs(100 * (m.level - p.level) - m.published_change * p.level) > 0.25 * p.level

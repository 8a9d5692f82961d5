SELECT year(issue_month)::INTEGER AS issue_year,
       if(fico_score BETWEEN 300 AND 850, fico_score // 20 * 20, NULL) AS fico_band,
       if(debt_to_income_ratio BETWEEN 0 AND 100, floor(debt_to_income_ratio * 0.1)::INTEGER * 10, NULL) AS dti_band,
       count(*) AS loan_count, avg(default_flag) FILTER (default_flag IN (0, 1)) AS bad_rate,
       sum(COLUMNS('^loan_amount_(usd|aud)$')) AS 'total_\0',
       sum(estimated_revenue_usd::DECIMAL(20, 2) - estimated_risk_amount_usd) AS estimated_margin_usd
FROM ${loans_in_aud}
GROUP BY 1, 2, 3

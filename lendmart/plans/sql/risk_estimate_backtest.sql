WITH rated AS (
    SELECT *, (estimated_risk_amount_usd::DECIMAL(24, 2) * 100)::HUGEINT AS risk,
           (loan_amount_usd::DECIMAL(24, 2) * 100)::HUGEINT AS amount,
           sign(risk) * ((2000000 * abs(risk) + amount) // (2 * amount)) AS millionths
    FROM loans
    WHERE default_flag IN (0, 1) AND loan_amount_usd > 0 AND estimated_risk_amount_usd IS NOT NULL
)
SELECT decile::INTEGER AS decile, count(*) AS loan_count,
       min(millionths) / 1e6 AS min_ratio, max(millionths) / 1e6 AS max_ratio, avg(default_flag) AS bad_rate,
       sum(risk) / sum(amount) AS estimated_risk_share, sum(amount * default_flag) / sum(amount) AS defaulted_amount_share
FROM (SELECT *, 1 + 10 * (row_number() OVER (ORDER BY millionths, loan_key) - 1) // count(*) OVER () AS decile FROM rated)
GROUP BY decile

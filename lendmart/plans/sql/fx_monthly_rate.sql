-- The quotes are summed as whole millionths, so that both quotients are rounded exactly.
SELECT rate_month,
       ((sign(units) * ((2 * abs(units) * 10000 + n) // (2 * n)))::DECIMAL(28, 0) * 0.0000000001)
           ::DECIMAL(18, 10) AS aud_to_usd,
       ((sign(units) * ((2 * n * 10000000000000000 + abs(units)) // (2 * abs(units))))::DECIMAL(28, 0) * 0.0000000001)
           ::DECIMAL(18, 10) AS usd_to_aud
FROM (
    SELECT date_trunc('month', rate_date)::DATE AS rate_month, (sum(aud_to_usd) * 1000000)::HUGEINT AS units,
           nullif(count(aud_to_usd), 0)::HUGEINT AS n
    FROM fx_daily
    GROUP BY ALL
)

SELECT rate_date, aud_to_usd,
       ((sign(units) * ((2 * 10000000000000000 + abs(units)) // (2 * abs(units))))::DECIMAL(28, 0) * 0.0000000001)
           ::DECIMAL(18, 10) AS usd_to_aud,
       * EXCLUDE (rate_date, aud_to_usd, units), date_trunc('month', rate_date)::DATE AS rate_month
FROM (SELECT *, (aud_to_usd::DECIMAL(30, 6) * 1000000)::HUGEINT AS units FROM fx_daily)

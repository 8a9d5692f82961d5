SELECT dataset, series_key, lag_months, count(*)::INTEGER AS months, corr(bad_rate, obs_value::DOUBLE) AS correlation
FROM ${monthly_performance}, unnest([0, 3, 6, 12]) AS lags(lag_months), ${monthly_series}
WHERE month = issue_month - to_months(lag_months) AND bad_rate IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 24 AND min(bad_rate) < max(bad_rate) AND min(obs_value) < max(obs_value)

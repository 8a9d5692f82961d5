SELECT dataset, series_key, month, max(obs_value) AS obs_value
FROM ${monthly_observations}
GROUP BY ALL

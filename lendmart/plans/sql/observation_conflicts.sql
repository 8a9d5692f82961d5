SELECT dataset, series_key, time_period, count(*) AS row_count, count(DISTINCT obs_value) AS distinct_values,
       min(obs_value) AS min_value, max(obs_value) AS max_value
FROM ${staged_rows}
WHERE obs_value IS NOT NULL
GROUP BY ALL
HAVING distinct_values > 1

SELECT dataset, period_year, count(*) AS row_count, count(*) - count(obs_value) AS null_values,
       count(obs_value_raw) - count(obs_value) AS coercion_failures
FROM ${delivered_rows}
WHERE file_id IN (SELECT min(file_id) FROM stat_files GROUP BY dataset, content)
GROUP BY ALL

SELECT dataset, count(obs_value) AS row_count, min(time_period) AS min_period, max(time_period) AS max_period,
       0::BIGINT AS null_values
FROM ${dataset_names} LEFT JOIN (FROM ${staged_rows} WHERE obs_value IS NOT NULL) USING (dataset)
GROUP BY dataset

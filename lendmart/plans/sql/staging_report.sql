SELECT names.dataset, count(staged.dataset) AS row_count,
       min(time_period) AS min_period, max(time_period) AS max_period,
       row_count - count(obs_value) AS null_values,
       count(obs_value_raw) - count(obs_value) AS coercion_failures,
       row_count - count(DISTINCT staged) FILTER (staged.dataset IS NOT NULL) AS duplicate_rows
FROM ${dataset_names} AS names LEFT JOIN ${staged_rows} AS staged ON staged.dataset = names.dataset
GROUP BY names.dataset

SELECT dataset, series_key, time_period, obs_value, file_id
FROM (FROM ${staged_rows} UNION ALL BY NAME FROM ${delivered_rows})
QUALIFY 1 = row_number() OVER (
    PARTITION BY dataset, series_key, time_period
    ORDER BY delivered_at DESC NULLS LAST, file_id DESC, coalesce(obs_status_code = 'r', false) DESC,
             obs_value DESC NULLS LAST
)

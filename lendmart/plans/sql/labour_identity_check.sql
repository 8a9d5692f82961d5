SELECT *, 100 * (labour_force - employed)::DOUBLE / labour_force::DOUBLE AS implied_rate
FROM (
    SELECT region_code, sex_code, age_code, adjustment_type_code, freq_code, time_period,
           max(obs_value) FILTER (measure_label = 'Unemployment rate') AS published_rate,
           max(obs_value) FILTER (measure_label = 'Employed persons') AS employed,
           max(obs_value) FILTER (measure_label = 'Labour Force') AS labour_force
    FROM ${dim_labour_force}
    GROUP BY ALL
)
WHERE labour_force > 0 AND abs(100 * (labour_force - employed) - published_rate * labour_force) > 0.1 * labour_force

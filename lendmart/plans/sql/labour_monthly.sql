SELECT CASE WHEN months BETWEEN 12 AND 119999 THEN make_date(months // 12, months % 12 + 1, 1) END AS period_month,
       max(obs_value) FILTER (measure_label = 'Unemployment rate') AS unemployment_rate,
       max(obs_value) FILTER (measure_label = 'Participation rate') AS participation_rate,
       max(obs_value) FILTER (measure_label = 'Employed persons') AS employed_persons,
       max(obs_value) FILTER (measure_label = 'Labour Force') AS labour_force_persons
FROM (
    SELECT period_year::BIGINT * 12 + period_month - 1 AS months, measure_label, obs_value
    FROM ${national_labour_series}
)
GROUP BY ALL

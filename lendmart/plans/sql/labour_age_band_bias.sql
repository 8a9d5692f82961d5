SELECT make_date(months // 12, months % 12 + 1, 1) AS period_month, measure_label, max(obs_value) AS mart_value,
       max(obs_value) FILTER (age_code = 'ALL') AS all_ages_value,
       mart_value::DOUBLE - all_ages_value::DOUBLE AS overstatement
FROM (
    SELECT period_year::BIGINT * 12 + period_month - 1 AS months, measure_label, age_code, obs_value
    FROM ${national_labour_series}
)
WHERE months BETWEEN 12 AND 119999
  AND measure_label IN ('Unemployment rate', 'Participation rate', 'Employed persons', 'Labour Force')
GROUP BY months, measure_label
HAVING mart_value IS DISTINCT FROM all_ages_value

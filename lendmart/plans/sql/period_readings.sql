SELECT dataset, freq_code, time_period, period_year, period_month, count(*) AS row_count
FROM ${staged_rows}
GROUP BY ALL

SELECT dataset, series_key, min(month) AS first_month, max(month) AS last_month, count(*)::INTEGER AS months_present,
       (datediff('month', min(month), max(month)) + 1 - count(*))::INTEGER AS months_missing,
       (count(*) FILTER (step > 1))::INTEGER AS gaps, coalesce(max(step) - 1, 0)::INTEGER AS longest_gap,
       last(obs_value ORDER BY month) AS latest_value
FROM (
    SELECT *, datediff('month', lag(month) OVER (PARTITION BY dataset, series_key ORDER BY month), month) AS step
    FROM ${monthly_series}
)
GROUP BY dataset, series_key

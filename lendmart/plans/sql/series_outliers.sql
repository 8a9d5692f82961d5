-- Two spare decimal places keep both medians exact.
WITH points AS (SELECT *, obs_value::DECIMAL(36, 12) AS value FROM ${monthly_series}),
pairs AS (
    SELECT p.*, n.value AS neighbour
    FROM points p JOIN points n USING (dataset, series_key)
    WHERE abs(datediff('month', p.month, n.month)) <= 6
),
centres AS (
    SELECT dataset, series_key, month, list(neighbour ORDER BY neighbour) AS sorted, len(sorted) AS n,
           ((sorted[(n + 1) // 2] + sorted[n // 2 + 1]) * 0.5)::DECIMAL(36, 12) AS centre
    FROM pairs
    GROUP BY dataset, series_key, month
),
spreads AS (
    SELECT dataset, series_key, month, obs_value, value, centre, n, list_sort(list(abs(neighbour - centre))) AS gaps,
           (gaps[(n + 1) // 2] + gaps[n // 2 + 1]) * 0.5 AS spread
    FROM pairs JOIN centres USING (dataset, series_key, month)
    GROUP BY dataset, series_key, month, obs_value, value, centre, n
)
SELECT dataset, series_key, month AS period_month, obs_value, centre::DOUBLE AS local_median,
       spread::DOUBLE AS local_spread
FROM spreads
WHERE n >= 7 AND spread > 0 AND abs(value - centre) > 10 * spread

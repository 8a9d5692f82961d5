WITH reports AS (
    SELECT dataset, series_key, time_period, delivered_at, file_id, max(obs_value) AS obs_value
    FROM ${delivered_rows}
    GROUP BY ALL
),
changes AS (
    SELECT *
    FROM reports
    WINDOW files AS (PARTITION BY dataset, series_key, time_period ORDER BY delivered_at, file_id)
    QUALIFY row_number() OVER files = 1 OR obs_value IS DISTINCT FROM lag(obs_value) OVER files
)
SELECT dataset, series_key, time_period, row_number() OVER files::INTEGER AS version, obs_value, file_id,
       delivered_at AS valid_from, lead(delivered_at) OVER files AS valid_to
FROM changes
WINDOW files AS (PARTITION BY dataset, series_key, time_period ORDER BY delivered_at, file_id)

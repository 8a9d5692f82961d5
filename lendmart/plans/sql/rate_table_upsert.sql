WITH incoming AS (
    SELECT rate_date, column_name, true AS reported,
           last(quote ORDER BY sheet_id, row_idx) FILTER (quote IS NOT NULL) AS latest
    FROM ${sheet_quotes}
    GROUP BY rate_date, column_name
),
kept AS (
    SELECT rate_date, column_name, count(stored) AS n, (sum(stored) * 1000000)::HUGEINT AS units
    FROM ${stored_quotes}
    GROUP BY rate_date, column_name
),
quotes AS (
    SELECT rate_date, column_name,
           coalesce(latest, (sign(units) * ((2 * abs(units) + n) // (2 * nullif(n, 0))))::DECIMAL(24, 0) * 0.000001)
               ::DECIMAL(18, 6) AS quote,
           CASE WHEN n IS NULL THEN 'inserted' WHEN reported THEN 'updated' ELSE 'untouched' END AS change_type
    FROM incoming FULL JOIN kept USING (rate_date, column_name)
)
SELECT * EXCLUDE (change_type), change_type FROM ${quotes_by_column}

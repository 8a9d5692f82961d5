SELECT date_trunc('month', rate_date)::DATE AS rate_month, column_name AS series, count(*) AS quotes,
       count(*) FILTER (distance = 0) AS agreeing, count(*) FILTER (distance > 0) AS differing,
       count(*) - count(distance) AS unstored, max(distance) AS max_difference
FROM (
    SELECT sheet_id, row_idx, rate_date, column_name, min(abs(quote::DECIMAL(19, 6) - stored)) AS distance
    FROM ${sheet_quotes} LEFT JOIN ${stored_quotes} USING (rate_date, column_name)
    WHERE quote IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL

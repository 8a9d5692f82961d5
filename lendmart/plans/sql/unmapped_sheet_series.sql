SELECT series, count(*) AS sheets
FROM ${sheet_headers} ANTI JOIN ${rate_series} USING (series)
WHERE col_idx > 0
GROUP BY series

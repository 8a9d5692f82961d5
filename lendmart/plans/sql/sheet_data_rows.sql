SELECT sheet_id, row_idx, (max(iso_date) FILTER (col_idx = 0))::DATE AS rate_date, rate_date IS NOT NULL AS kept
FROM sheet_cells JOIN ${sheet_header_rows} USING (sheet_id) LEFT JOIN ${sheet_dates} USING (kind, value)
WHERE row_idx > header_row
GROUP BY sheet_id, row_idx

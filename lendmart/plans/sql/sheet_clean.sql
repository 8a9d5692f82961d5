SELECT sheet_id, row_idx, rate_date, col_idx, series, value
FROM ${sheet_data_rows}
LEFT JOIN ${sheet_kept_series} USING (sheet_id)
LEFT JOIN ${sheet_numbers} USING (sheet_id, row_idx, col_idx)
WHERE kept

SELECT sheet_id, row_idx, rate_date, column_name,
       if(value IS NULL, NULL, try_cast(text AS DECIMAL(18, 6))) AS quote
FROM ${sheet_data_rows} CROSS JOIN ${rate_series}
LEFT JOIN ${sheet_headers} USING (sheet_id, series)
LEFT JOIN ${sheet_numbers} USING (sheet_id, row_idx, col_idx)
WHERE kept

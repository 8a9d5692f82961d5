SELECT sheet_id, col_idx, series
FROM ${sheet_headers} SEMI JOIN (FROM ${sheet_numbers} WHERE value IS NOT NULL) USING (sheet_id, col_idx)

SELECT sheet_id, row_idx, col_idx, text,
       if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(text AS DOUBLE)),
          try_cast(text AS DOUBLE), NULL) AS value
FROM ${stripped_cells} JOIN ${sheet_data_rows} USING (sheet_id, row_idx)
WHERE kept AND col_idx > 0

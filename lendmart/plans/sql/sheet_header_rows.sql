SELECT sheet_id, coalesce(marker_row, 10) AS header_row, marker_row IS NOT NULL AS marker_found
FROM (
    SELECT sheet_id, min(row_idx) FILTER (col_idx = 0 AND lower(text) = 'series id') AS marker_row
    FROM ${stripped_cells}
    GROUP BY sheet_id
)

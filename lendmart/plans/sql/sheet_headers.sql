WITH RECURSIVE headings AS (
    SELECT s.*,
           CASE WHEN s.col_idx = 0 THEN 'rate_date' WHEN text NOT IN ('', 'nan', 'None') THEN text
                ELSE 'col_' || s.col_idx END AS heading
    FROM (
        SELECT sheet_id, header_row, marker_found, unnest(range(max(col_idx) + 1))::INTEGER AS col_idx
        FROM sheet_cells JOIN ${sheet_header_rows} USING (sheet_id)
        GROUP BY sheet_id, header_row, marker_found
        HAVING max(row_idx) >= header_row
    ) s
    LEFT JOIN ${stripped_cells} c ON c.sheet_id = s.sheet_id AND c.row_idx = header_row AND c.col_idx = s.col_idx
),
wanted_names AS (SELECT sheet_id AS owner, col_idx + 1 AS position, heading AS name FROM headings)
SELECT sheet_id, col_idx, header_row, marker_found, name AS series
FROM headings JOIN ${unique_names} ON owner = sheet_id AND position = col_idx + 1

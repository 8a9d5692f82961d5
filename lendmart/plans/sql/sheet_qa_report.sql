WITH days AS (
    SELECT sheet_id, count(*) AS n, min(rate_date) AS first_date, max(rate_date) AS last_date
    FROM ${sheet_data_rows}
    WHERE kept
    GROUP BY sheet_id
),
names AS (
    SELECT sheet_id, count(*) AS width, string_agg(series, ',' ORDER BY col_idx) AS series
    FROM ${sheet_kept_series}
    GROUP BY sheet_id
)
SELECT sheet_id, coalesce(n, 0) AS row_count, if(n > 0, 1 + coalesce(width, 0), 0)::INTEGER AS column_count,
       if(n > 0, concat_ws(',', 'rate_date', series), '') AS column_names, first_date, last_date
FROM (SELECT DISTINCT sheet_id FROM sheet_cells) LEFT JOIN days USING (sheet_id) LEFT JOIN names USING (sheet_id)

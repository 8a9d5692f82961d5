SELECT c.table_name, c.column_name, count(v.column_name) AS row_count, row_count - count(value) AS null_count,
       row_count - count(nullif(value, '')) AS blank_count, count(DISTINCT value) AS distinct_count,
       min(value) AS least_value, max(value) AS greatest_value
FROM information_schema.columns c
LEFT JOIN ${input_values} v ON v.table_name = c.table_name AND v.column_name = c.column_name
WHERE c.table_name IN ('loans', 'loan_updates', 'fx_daily') OR c.table_name LIKE 'raw%'
GROUP BY c.table_name, c.column_name

SELECT table_name, column_name, distinct_count, blank_count
FROM ${input_column_statistics}
WHERE table_name LIKE 'raw%'

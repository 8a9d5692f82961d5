SELECT table_name, row_count, least_value AS min_period, greatest_value AS max_period
FROM ${input_column_statistics}
WHERE column_name IN ('issue_month', 'rate_date', 'time_period')

SELECT table_name, array_to_string(list(column_name ORDER BY ordinal_position), ',') AS column_names,
       count(*)::INTEGER AS column_count, row_count
FROM ${period_coverage} JOIN information_schema.columns USING (table_name)
GROUP BY table_name, row_count

SELECT table_name, column_name, null_count FROM ${input_column_statistics}

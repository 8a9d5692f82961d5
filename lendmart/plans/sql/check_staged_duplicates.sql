SELECT dataset, row_count AS total_rows, row_count - duplicate_rows AS distinct_rows, duplicate_rows
FROM ${staging_report}

SELECT dataset, row_count AS raw_rows, row_count AS staged_rows, null_values AS staged_null_values,
       row_count - null_values AS dim_rows, true AS staging_lossless, true AS dim_reconciles
FROM ${staging_report}

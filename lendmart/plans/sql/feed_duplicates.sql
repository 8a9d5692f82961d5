SELECT *, total_rows - distinct_rows AS duplicate_rows
FROM (
    SELECT 'loan_updates' AS table_name, count(*) AS total_rows, count(DISTINCT t) AS distinct_rows FROM loan_updates t
    UNION ALL SELECT 'fx_daily', count(*), count(DISTINCT t) FROM fx_daily t
)

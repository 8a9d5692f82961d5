SELECT 'loans' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM loans)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'loan_updates' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_updates)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'fx_daily' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM fx_daily)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_business_structure' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_business_structure)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_business_turnover' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_business_turnover)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_labour_force' AS table_name, column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_labour_force)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))

SELECT 'raw_business_structure' AS table_name, * FROM raw_business_structure
UNION ALL BY NAME SELECT 'raw_business_turnover' AS table_name, * FROM raw_business_turnover
UNION ALL BY NAME SELECT 'raw_labour_force' AS table_name, * FROM raw_labour_force

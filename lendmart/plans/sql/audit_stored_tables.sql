WITH expected AS (
    SELECT 'business_structure' AS dataset, column_name FROM (DESCRIBE raw_business_structure)
    UNION ALL SELECT 'business_turnover', column_name FROM (DESCRIBE raw_business_turnover)
    UNION ALL SELECT 'labour_force', column_name FROM (DESCRIBE raw_labour_force)
),
sound AS MATERIALIZED (FROM ${csv_records} WHERE file_is_sound AND dataset IN (SELECT dataset FROM expected)),
headings AS MATERIALIZED ${header_normalize},
raw_columns AS (FROM expected UNION SELECT dataset, column_name FROM sound JOIN headings USING (file_id)),
records AS MATERIALIZED ${csv_raw_load},
staged AS (
    WITH raw_business_structure AS (FROM records WHERE dataset = 'business_structure'),
    raw_business_turnover AS (FROM records WHERE dataset = 'business_turnover'),
    raw_labour_force AS (FROM records WHERE dataset = 'labour_force')
    SELECT 'stg_business_structure' AS table_name, to_json(t) AS fields
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ${stage_business_structure}) AS t
    UNION ALL SELECT 'stg_business_turnover', to_json(t)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ${stage_business_turnover}) AS t
    UNION ALL SELECT 'stg_labour_force', to_json(t)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ${stage_labour_force}) AS t
),
cells AS MATERIALIZED (
    SELECT 'raw_' || dataset AS table_name, [file_id, record_no] AS row_id, column_name, fields[position] AS value
    FROM sound JOIN raw_columns USING (dataset) LEFT JOIN headings USING (file_id, column_name)
    WHERE record_no > 1
    UNION ALL
    SELECT table_name, row_id, unnest(json_keys(fields)), unnest(fields ->> '$.*')
    FROM (SELECT *, [row_number() OVER ()] AS row_id FROM staged)
),
sizes AS (
    SELECT table_name, count(*) AS row_count, count(*) - count(DISTINCT whole) AS duplicate_rows
    FROM (SELECT table_name, list(value ORDER BY column_name) AS whole FROM cells GROUP BY table_name, row_id)
    GROUP BY table_name
)
SELECT table_name, column_name, count(DISTINCT value) AS distinct_count,
       count(*) FILTER (coalesce(value, '') = '') AS blank_count, row_count, duplicate_rows
FROM cells JOIN sizes USING (table_name)
GROUP BY ALL

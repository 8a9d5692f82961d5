WITH files AS (
    SELECT file_id, dataset,
           CASE WHEN NOT file_is_sound THEN 'malformed' WHEN count(record) = 0 THEN 'empty' ELSE 'ok' END AS status,
           list(len(fields) ORDER BY record_no)[2:] AS widths
    FROM ${csv_records}
    GROUP BY file_id, dataset, file_is_sound
),
headers AS (SELECT file_id, 'ok' AS status, list(column_name) AS names FROM ${header_normalize} GROUP BY file_id),
layouts AS (
    SELECT table_name[5:] AS dataset, list(column_name ORDER BY ordinal_position) AS expected
    FROM information_schema.columns
    WHERE table_name IN ('raw_business_structure', 'raw_business_turnover', 'raw_labour_force')
    GROUP BY table_name
),
findings AS (
    SELECT file_id, len(names)::INTEGER AS header_fields, len(widths) AS records,
           len([w FOR w IN widths IF w < len(names)]) AS short_records,
           len([w FOR w IN widths IF w > len(names)]) AS long_records,
           coalesce(array_to_string([c FOR c IN expected IF NOT list_contains(names, c)], ','), '') AS missing_columns
    FROM files JOIN headers USING (file_id, status) LEFT JOIN layouts USING (dataset)
)
SELECT file_id, status, findings.* EXCLUDE (file_id) FROM files LEFT JOIN findings USING (file_id)

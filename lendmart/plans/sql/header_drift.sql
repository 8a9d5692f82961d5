WITH headers AS (
    SELECT file_id, dataset, delivered_at, string_agg(h.column_name, ',' ORDER BY position) AS column_names,
           string_agg(h.column_name, ',' ORDER BY position) FILTER (c.column_name IS NULL) AS extra_columns
    FROM ${header_normalize} h
    JOIN stat_files USING (file_id)
    LEFT JOIN information_schema.columns c ON c.table_name = 'raw_' || dataset AND c.column_name = h.column_name
    GROUP BY ALL
)
SELECT dataset, column_names, count(*) AS files, min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at, missing_columns, coalesce(extra_columns, '') AS extra_columns
FROM headers JOIN ${csv_file_audit} USING (file_id)
WHERE status = 'ok'
GROUP BY ALL

SELECT file_id, dataset, file_name, delivered_at, count(*) OVER same AS copies,
       max(delivered_at) OVER same AS last_resent_at
FROM stat_files
WINDOW same AS (PARTITION BY dataset, content)
QUALIFY copies > 1 AND row_number() OVER (same ORDER BY delivered_at, file_id) = 1

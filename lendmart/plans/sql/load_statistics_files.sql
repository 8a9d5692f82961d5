SELECT dataset, count(DISTINCT file_id) FILTER (file_is_sound) AS files_loaded,
       count(DISTINCT file_id) FILTER (NOT file_is_sound) AS files_rejected,
       count(*) FILTER (file_is_sound AND record_no > 1) AS row_count
FROM ${csv_records}
GROUP BY dataset

-- The delivered records, staged. The file's ID travels through staging in place of the dataflow's.
WITH records AS (SELECT * REPLACE (file_id AS structure_id) FROM ${csv_raw_load}),
raw_business_structure AS (FROM records WHERE dataset = 'business_structure'),
raw_business_turnover AS (FROM records WHERE dataset = 'business_turnover'),
raw_labour_force AS (FROM records WHERE dataset = 'labour_force')
SELECT staged.*, file_id, delivered_at FROM ${staged_rows} AS staged JOIN stat_files ON file_id = dataflow_id

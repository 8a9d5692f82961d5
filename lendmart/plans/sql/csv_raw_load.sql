SELECT * EXCLUDE (record_no)
FROM (
    PIVOT (
        SELECT file_id, dataset, record_no, column_name, fields[position] AS field
        FROM ${csv_records} JOIN ${header_normalize} USING (file_id)
        WHERE file_is_sound AND record_no > 1
    ) ON column_name IN (
        'structure', 'structure_id', 'structure_name', 'action', 'measure', 'measure_2', 'it_emp_size',
        'employment_size', 'anzsic_2006', 'innov_status', 'innovation_status', 'asgs_2016', 'price_adjustment',
        'price_adjustment_2', 'sex', 'sex_2', 'age', 'age_2', 'tsest', 'adjustment_type', 'industry', 'industry_2',
        'region', 'region_2', 'freq', 'frequency', 'frequency_2', 'time_period', 'time_period_2', 'obs_value',
        'observation_value', 'unit_measure', 'unit_of_measure', 'unit_mult', 'unit_of_multiplier', 'obs_status',
        'observation_status', 'obs_comment', 'observation_comment', 'decimals', 'decimals_2'
    ) USING max(field)
)

SELECT structure_id AS dataflow_id, structure_name AS dataflow_name,
       measure AS measure_code, measure_2 AS measure_label,
       it_emp_size AS employment_size_code, employment_size AS employment_size_label,
       anzsic_2006 AS industry_code, industry AS industry_label,
       innov_status AS innovation_status_code, innovation_status AS innovation_status_label,
       asgs_2016 AS region_code, region AS region_label,
       frequency AS freq_code, frequency_2 AS freq_label,
       time_period,
       try_cast(try_cast(numbers[1] AS DECIMAL(38, 0)) AS INTEGER) AS period_year,
       try_cast(try_cast(numbers[2] AS DECIMAL(38, 0)) AS INTEGER) AS period_month,
       obs_value AS obs_value_raw, try_cast(numbers[3] AS DECIMAL(38, 10)) AS obs_value,
       unit_measure AS unit_measure_code, unit_of_measure AS unit_measure_label,
       obs_status AS obs_status_code, observation_status AS obs_status_label,
       obs_comment
FROM (
    SELECT *,
           [if(frequency = 'A', time_period, NULL), if(frequency = 'M', split_part(time_period, '-', 2), NULL),
            obs_value] AS texts,
           [if(regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), trim(t), NULL)
            FOR t IN texts] AS numbers
    FROM raw_business_structure
)

SELECT structure_id AS dataflow_id, structure_name AS dataflow_name,
       measure AS measure_code, measure_2 AS measure_label,
       price_adjustment AS price_adjustment_code, price_adjustment_2 AS price_adjustment_label,
       tsest AS adjustment_type_code, adjustment_type AS adjustment_type_label,
       industry AS industry_code, industry_2 AS industry_label,
       region AS region_code, region_2 AS region_label,
       freq AS freq_code, frequency AS freq_label,
       time_period,
       try_cast(try_cast(numbers[1] AS DECIMAL(38, 0)) AS INTEGER) AS period_year,
       try_cast(try_cast(numbers[2] AS DECIMAL(38, 0)) AS INTEGER) AS period_month,
       obs_value AS obs_value_raw, try_cast(numbers[3] AS DECIMAL(38, 10)) AS obs_value,
       unit_measure AS unit_measure_code, unit_of_measure AS unit_measure_label,
       unit_mult AS unit_multiplier_code, unit_of_multiplier AS unit_multiplier_label,
       obs_status AS obs_status_code, observation_status AS obs_status_label,
       obs_comment
FROM (
    SELECT *,
           [CASE freq WHEN 'A' THEN time_period WHEN 'M' THEN split_part(time_period, '-', 1) END,
            if(freq = 'M', split_part(time_period, '-', 2), NULL), obs_value] AS texts,
           [if(regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), trim(t), NULL)
            FOR t IN texts] AS numbers
    FROM raw_business_turnover
)

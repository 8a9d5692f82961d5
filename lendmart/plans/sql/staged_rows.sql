SELECT * EXCLUDE (codes), array_to_string([coalesce(code, '') FOR code IN codes], '|') AS series_key
FROM (
    SELECT 'business_structure' AS dataset, *,
           [measure_code, employment_size_code, industry_code, innovation_status_code, region_code, freq_code] AS codes
    FROM ${stage_business_structure}
    UNION ALL BY NAME
    SELECT 'business_turnover' AS dataset, *,
           [measure_code, price_adjustment_code, adjustment_type_code, industry_code, region_code, freq_code] AS codes
    FROM ${stage_business_turnover}
    UNION ALL BY NAME
    SELECT 'labour_force' AS dataset, *,
           [measure_code, sex_code, age_code, adjustment_type_code, region_code, freq_code] AS codes
    FROM ${stage_labour_force}
)

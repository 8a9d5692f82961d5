SELECT *, try_cast(time_period || '-01' AS DATE) AS month
FROM ${staged_rows}
WHERE dataset <> 'business_structure' AND freq_code = 'M' AND obs_value IS NOT NULL
  AND regexp_full_match(time_period, '\d{4}-(0[1-9]|1[0-2])') AND time_period NOT LIKE '0000%'

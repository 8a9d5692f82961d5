SELECT *
FROM ${dim_labour_force}
WHERE region_label = 'Australia' AND adjustment_type_label = 'Seasonally Adjusted' AND freq_code = 'M'
  AND sex_label = 'Persons'

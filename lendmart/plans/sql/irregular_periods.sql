SELECT dataset, time_period,
       CASE WHEN months BETWEEN 12 AND 119999 THEN make_date(months // 12, months % 12 + 1, 1) END AS mart_month,
       row_count
FROM (SELECT *, period_year::BIGINT * 12 + period_month - 1 AS months FROM ${period_readings})
WHERE freq_code = 'M'
  AND (regexp_full_match(time_period, '\d{4}-(0[1-9]|1[0-2])') AND time_period NOT LIKE '0000%') IS NOT TRUE

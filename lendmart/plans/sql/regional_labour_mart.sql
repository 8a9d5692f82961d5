WITH regions AS (
    SELECT region_code, month AS period_month,
           max(scaled) FILTER (measure_label = 'Unemployment rate') AS unemployment_rate,
           max(scaled) FILTER (measure_label = 'Participation rate') AS participation_rate,
           max(scaled) FILTER (measure_label = 'Employed persons') AS employed_persons,
           max(scaled) FILTER (measure_label = 'Labour Force') AS labour_force_persons
    FROM (
        SELECT *, obs_value::DOUBLE * 10 ** try_cast(unit_multiplier_code AS INTEGER) AS scaled
        FROM ${monthly_observations}
        WHERE sex_label = 'Persons' AND age_code = 'ALL' AND adjustment_type_label = 'Seasonally Adjusted'
          AND region_code IS NOT NULL AND regexp_full_match(unit_multiplier_code, '\d')
    )
    GROUP BY region_code, month
)
SELECT r.*, r.unemployment_rate - earlier.unemployment_rate AS year_change,
       r.unemployment_rate - nation.unemployment_rate AS national_gap
FROM regions r
LEFT JOIN regions earlier
       ON earlier.region_code = r.region_code AND earlier.period_month + INTERVAL 1 YEAR = r.period_month
LEFT JOIN regions nation ON nation.region_code = 'AUS' AND nation.period_month = r.period_month

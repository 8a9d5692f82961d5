WITH names AS (
    SELECT table_name, array_to_string(list(column_name ORDER BY ordinal_position), ',') AS column_names,
           if(bool_or(column_name = 'freq'), 'freq', 'frequency') AS freq_column
    FROM information_schema.columns
    WHERE table_name IN ('raw_business_structure', 'raw_business_turnover', 'raw_labour_force')
    GROUP BY table_name
)
SELECT names.table_name, column_names, count(raw.table_name) AS row_count, freq_column,
       min(time_period) AS min_period, max(time_period) AS max_period,
       count(raw.table_name) - count(obs_value) AS null_values,
       count(obs_value) FILTER (NOT regexp_full_match(obs_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                                OR abs(try_cast(obs_value AS DOUBLE)) >= 1e38) AS non_numeric_values
FROM names LEFT JOIN ${raw_rows} AS raw ON raw.table_name = names.table_name
GROUP BY ALL

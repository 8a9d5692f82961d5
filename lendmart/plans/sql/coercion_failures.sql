SELECT dataset, obs_value_raw,
       if(regexp_full_match(obs_value_raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'), 'overflow', 'not_a_number')
           AS reason,
       count(*) AS row_count
FROM ${staged_rows}
WHERE obs_value_raw IS NOT NULL AND obs_value IS NULL
GROUP BY ALL

SELECT dataset, dimension,
       row_number() OVER (PARTITION BY dataset, dimension ORDER BY row_count DESC, label)::INTEGER AS position,
       label, row_count
FROM (
    SELECT dataset, pair[1] AS dimension, pair[2] AS label, count(*) AS row_count
    FROM ${staged_rows},
         unnest([['measure', measure_label], ['region', region_label], ['industry', industry_label]]) AS pairs(pair)
    WHERE obs_value IS NOT NULL AND NOT (dataset = 'labour_force' AND pair[1] = 'industry')
    GROUP BY ALL
)
QUALIFY position <= 10

WITH files AS (FROM stat_files WHERE dataset IN ('business_turnover', 'labour_force')),
known AS MATERIALIZED (
    -- Staging passes the comment through, so here it carries the moment.
    SELECT * REPLACE (as_of::VARCHAR AS obs_comment)
    FROM ${csv_raw_load} JOIN (SELECT file_id, delivered_at FROM files) USING (file_id)
    JOIN (SELECT DISTINCT delivered_at AS as_of FROM files) ON delivered_at <= as_of
    QUALIFY 1 = rank() OVER (
        PARTITION BY as_of, dataset, measure, tsest, region, freq, time_period,
                     if(dataset = 'labour_force', [sex, age], [price_adjustment, industry])
        ORDER BY delivered_at DESC, file_id DESC
    )
),
raw_business_turnover AS (FROM known WHERE dataset = 'business_turnover'),
raw_labour_force AS (FROM known WHERE dataset = 'labour_force'),
national AS (
    SELECT *, period_year::BIGINT * 12 + period_month - 1 AS months
    FROM (
        SELECT *, measure_label AS turnover FROM ${stage_business_turnover}
        UNION ALL BY NAME SELECT *, measure_label AS labour FROM ${stage_labour_force} WHERE sex_label = 'Persons'
    )
    WHERE region_label = 'Australia' AND adjustment_type_label = 'Seasonally Adjusted' AND freq_code = 'M'
)
SELECT obs_comment::TIMESTAMP AS as_of, make_date(months // 12, months % 12 + 1, 1) AS period_month,
       avg(obs_value) FILTER (turnover = 'Business Turnover Index') AS business_turnover_index,
       avg(obs_value) FILTER (turnover = 'Business Turnover Percentage Change') AS business_turnover_pct_change,
       max(obs_value) FILTER (labour = 'Unemployment rate') AS unemployment_rate,
       max(obs_value) FILTER (labour = 'Participation rate') AS participation_rate,
       max(obs_value) FILTER (labour = 'Employed persons') AS employed_persons,
       max(obs_value) FILTER (labour = 'Labour Force') AS labour_force_persons
FROM national
WHERE obs_value IS NOT NULL AND months BETWEEN 12 AND 119999
GROUP BY ALL

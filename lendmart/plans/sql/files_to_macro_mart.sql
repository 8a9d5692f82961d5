WITH newest AS (
    SELECT *
    FROM ${csv_raw_load} JOIN (SELECT file_id, delivered_at FROM stat_files) USING (file_id)
    QUALIFY 1 = rank() OVER (
        PARTITION BY dataset, measure, tsest, region, freq, time_period,
                     if(dataset = 'labour_force', [sex, age], [price_adjustment, industry])
        ORDER BY delivered_at DESC, file_id DESC
    )
),
raw_business_turnover AS (FROM newest WHERE dataset = 'business_turnover'),
raw_labour_force AS (FROM newest WHERE dataset = 'labour_force')
SELECT * FROM ${macro_context_monthly} WHERE period_month IS NOT NULL

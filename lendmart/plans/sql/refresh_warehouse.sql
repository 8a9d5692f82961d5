WITH newest AS MATERIALIZED (
    FROM (
        FROM ${csv_raw_load} JOIN (SELECT file_id, delivered_at FROM stat_files) USING (file_id)
        UNION ALL BY NAME SELECT *, 'business_turnover' AS dataset FROM raw_business_turnover
        UNION ALL BY NAME SELECT *, 'labour_force' AS dataset FROM raw_labour_force
    )
    QUALIFY 1 = rank() OVER (
        PARTITION BY dataset, measure, tsest, region, freq, time_period,
                     if(dataset = 'labour_force', [sex, age], [price_adjustment, industry])
        ORDER BY delivered_at DESC NULLS LAST, file_id DESC
    )
),
all_rates AS (SELECT rate_date, aud_to_usd FROM fx_daily UNION ALL FROM ${late_daily_rates}),
merged AS ${merged_loans}
FROM (
    WITH loans AS (FROM merged), fx_daily AS (FROM all_rates),
    raw_business_turnover AS (FROM newest WHERE dataset = 'business_turnover'),
    raw_labour_force AS (FROM newest WHERE dataset = 'labour_force')
    FROM ${portfolio_with_macro}
)

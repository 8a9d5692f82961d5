WITH records AS MATERIALIZED ${csv_raw_load},
raw_business_structure AS (FROM records WHERE dataset = 'business_structure'),
raw_business_turnover AS (FROM records WHERE dataset = 'business_turnover'),
raw_labour_force AS (FROM records WHERE dataset = 'labour_force'),
periods AS (
    SELECT layer || dataset AS table_name, time_period AS period
    FROM ${staged_rows}, unnest(['raw_', 'stg_', 'dim_']) AS layers(layer)
    WHERE layer <> 'dim_' OR obs_value IS NOT NULL
    UNION ALL SELECT 'stg_fx_rates', rate_date::VARCHAR FROM fx_daily
    UNION ALL SELECT 'fct_loans_aud', issue_month::VARCHAR FROM loans
    UNION ALL SELECT DISTINCT 'mart_portfolio', issue_month::VARCHAR FROM loans
    UNION ALL SELECT DISTINCT 'mart_executive', issue_month::VARCHAR FROM loans
    UNION ALL SELECT 'mart_macro', period_month::VARCHAR FROM ${macro_context_monthly}
)
SELECT name AS table_name, count(periods.table_name) AS row_count, min(period) AS min_period, max(period) AS max_period
FROM unnest([
    'raw_business_structure', 'raw_business_turnover', 'raw_labour_force',
    'stg_business_structure', 'stg_business_turnover', 'stg_labour_force',
    'dim_business_structure', 'dim_business_turnover', 'dim_labour_force',
    'stg_fx_rates', 'fct_loans_aud', 'mart_portfolio', 'mart_macro', 'mart_executive'
]) AS published(name)
LEFT JOIN periods ON periods.table_name = name
GROUP BY name

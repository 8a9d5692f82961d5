WITH metrics AS (
    UNPIVOT (SELECT issue_month, loan_count::DOUBLE AS loan_count, bad_rate FROM ${monthly_performance})
    ON loan_count, bad_rate INTO NAME metric VALUE x
),
indicators AS (
    UNPIVOT (SELECT period_month, COLUMNS(* EXCLUDE (period_month))::DOUBLE FROM ${macro_context_monthly})
    ON COLUMNS(* EXCLUDE (period_month)) INTO NAME indicator VALUE y
),
pairs AS (SELECT *, datediff('month', period_month, issue_month) AS lag_months FROM metrics, indicators),
combinations AS (
    SELECT *
    FROM unnest(['loan_count', 'bad_rate']) AS m(metric),
         unnest(['business_turnover_index', 'business_turnover_pct_change', 'unemployment_rate', 'participation_rate',
                 'employed_persons', 'labour_force_persons']) AS i(indicator),
         range(13) AS l(lag_months)
)
SELECT metric, indicator, lag_months::INTEGER AS lag_months, count(x)::INTEGER AS months,
       if(count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM combinations LEFT JOIN pairs USING (metric, indicator, lag_months)
GROUP BY metric, indicator, lag_months

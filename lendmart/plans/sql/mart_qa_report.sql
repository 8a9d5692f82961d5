WITH metrics AS (
    SELECT 'portfolio' AS mart, issue_month AS month, metric, missing
    FROM (
        SELECT issue_month,
               COLUMNS(['total_loan_amount_aud', 'avg_applied_usd_to_aud', 'bad_loan_count', 'avg_dti']) IS NULL
        FROM ${portfolio_monthly}
    ) UNPIVOT (missing FOR metric IN (COLUMNS(* EXCLUDE (issue_month))))
    UNION ALL
    SELECT 'macro', *
    FROM (SELECT period_month, COLUMNS(* EXCLUDE (period_month)) IS NULL FROM ${macro_context_monthly})
    UNPIVOT (missing FOR metric IN (COLUMNS(* EXCLUDE (period_month))))
    UNION ALL
    SELECT 'executive', *
    FROM (
        SELECT issue_month, COLUMNS(['unemployment_rate', 'business_turnover_index', 'total_loan_amount_aud']) IS NULL
        FROM ${portfolio_with_macro}
    ) UNPIVOT (missing FOR metric IN (COLUMNS(* EXCLUDE (issue_month))))
),
checked AS (
    SELECT 'portfolio' AS mart,
           unnest(['total_loan_amount_aud', 'avg_applied_usd_to_aud', 'bad_loan_count', 'avg_dti']) AS metric
    UNION ALL
    SELECT 'macro', unnest(['business_turnover_index', 'business_turnover_pct_change', 'unemployment_rate',
                            'participation_rate', 'employed_persons', 'labour_force_persons'])
    UNION ALL
    SELECT 'executive', unnest(['unemployment_rate', 'business_turnover_index', 'total_loan_amount_aud'])
)
SELECT mart, metric, count(*) FILTER (missing) AS null_count, count(missing) AS row_count,
       min(month) AS min_month, max(month) AS max_month
FROM checked LEFT JOIN metrics USING (mart, metric)
GROUP BY ALL

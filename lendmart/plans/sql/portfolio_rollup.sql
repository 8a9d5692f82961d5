SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, issue_month)::DATE END AS period_start, all_purposes,
       if(all_purposes, NULL, fact.loan_purpose_key) AS loan_purpose_key,
       count(*) AS loan_count, count(loan_amount_aud) AS converted_count,
       sum(COLUMNS('^loan_amount_(usd|aud)$')) AS 'total_\0',
       avg(default_flag) FILTER (default_flag IN (0, 1)) AS bad_rate
FROM ${loans_in_aud} AS fact,
     unnest(['month', 'quarter', 'year', 'all']) AS grains(grain), unnest([true, false]) AS scopes(all_purposes)
GROUP BY 1, 2, 3, 4

SELECT month AS period_month, loan_count, amount_usd, sum(amount_usd) OVER months AS cumulative_amount_usd,
       (amount_usd - lag(amount_usd) OVER months) / nullif(lag(amount_usd) OVER months, 0) AS month_growth,
       (amount_usd - lag(amount_usd, 12) OVER months) / nullif(lag(amount_usd, 12) OVER months, 0) AS year_growth,
       sum(bad) OVER last_year / nullif(sum(resolved) OVER last_year, 0) AS trailing_bad_rate
FROM (SELECT *, coalesce(amount, 0) AS amount_usd FROM ${calendar_months})
WINDOW months AS (ORDER BY month), last_year AS (ORDER BY month ROWS 11 PRECEDING)

WITH months AS (
    SELECT *, count(aud_to_usd) OVER (ORDER BY month) AS covered_so_far
    FROM ${calendar_months} LEFT JOIN ${fx_monthly_rate} ON month = rate_month
)
SELECT min(month) AS gap_start, max(month) AS gap_end, count(*)::INTEGER AS months,
       count(rate_month)::INTEGER AS null_rate_months, sum(loan_count)::BIGINT AS loan_count,
       sum(amount) AS total_loan_amount_usd
FROM months
WHERE aud_to_usd IS NULL
GROUP BY covered_so_far

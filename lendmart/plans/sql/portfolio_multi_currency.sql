WITH means AS (
    UNPIVOT (SELECT date_trunc('month', rate_date) AS month, avg(COLUMNS('^aud_to_')) FROM fx_daily GROUP BY month)
    ON COLUMNS('^aud_to_') INTO NAME series VALUE mean
),
months AS (
    SELECT issue_month, count(*) AS loan_count, sum(loan_amount_usd) AS total_loan_amount_usd,
           unnest(split('CNY JPY EUR KRW GBP SGD INR THB NZD TWD MYR IDR VND AED PGK HKD CAD ZAR CHF PHP SDR', ' '))
           AS currency
    FROM loans
    WHERE issue_month IS NOT NULL
    GROUP BY issue_month
)
SELECT issue_month, currency, loan_count, total_loan_amount_usd, other.mean / nullif(usd.mean, 0) AS usd_to_currency,
       total_loan_amount_usd::DOUBLE * usd_to_currency AS total_loan_amount
FROM months
LEFT JOIN means usd ON usd.month = issue_month AND usd.series = 'aud_to_usd'
LEFT JOIN means other ON other.month = issue_month AND other.series = 'aud_to_' || lower(currency)

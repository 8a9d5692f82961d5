WITH months AS (
    SELECT issue_month, sum(loan_amount_usd) AS usd, usd_to_aud AS rate
    FROM ${loans_in_aud}
    WHERE loan_amount_aud IS NOT NULL
    GROUP BY ALL
)
SELECT m.issue_month, m.usd * m.rate AS amount_aud, p.usd * p.rate AS prior_amount_aud,
       (m.usd - p.usd) * p.rate AS volume_effect_aud, m.usd * (m.rate - p.rate) AS rate_effect_aud
FROM months m JOIN months p ON m.issue_month = p.issue_month + INTERVAL 1 YEAR

SELECT issue_month,
       row_number() OVER (PARTITION BY issue_month ORDER BY estimated_risk_amount_usd DESC, loan_key)::INTEGER
           AS position,
       loan_key, estimated_risk_amount_usd, estimated_risk_amount_aud,
       estimated_risk_amount_usd / nullif(sum(estimated_risk_amount_usd) OVER (PARTITION BY issue_month), 0)
           AS risk_share
FROM ${loans_in_aud}
WHERE estimated_risk_amount_usd IS NOT NULL
QUALIFY position <= 10

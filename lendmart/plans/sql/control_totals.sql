SELECT sum(COLUMNS('^loan_amount_(usd|aud)$')) AS 'total_\0',
       sum(COLUMNS('^estimated_revenue_(usd|aud)$')) AS 'total_\0',
       sum(COLUMNS('^estimated_risk_amount_(usd|aud)$')) AS 'total_\0'
FROM ${loans_in_aud}

WITH loans AS (SELECT DISTINCT * FROM loan_updates)
SELECT update_id, changed_at, loan_key, issue_month, loan_amount_usd, COLUMNS('aud'), fx_match_status
FROM ${loans_in_aud}

SELECT loan_key, issue_month, loan_amount_usd, fx_match_status FROM ${loans_in_aud} WHERE loan_amount_aud IS NULL

SELECT *, 'untouched' AS change_type FROM loans ANTI JOIN loan_updates USING (loan_key)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at), if(loan_key IN (SELECT loan_key FROM loans), 'updated', 'inserted')
FROM ${latest_updates}

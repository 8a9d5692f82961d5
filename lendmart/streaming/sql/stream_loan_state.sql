SELECT latest.* EXCLUDE (update_id, changed_at), update_id, changed_at, update_count, first_default_at
FROM ${latest_updates} AS latest
JOIN (
    SELECT loan_key, count(DISTINCT update_id) AS update_count,
           min(changed_at) FILTER (default_flag = 1) AS first_default_at
    FROM loan_updates
    GROUP BY loan_key
) USING (loan_key)

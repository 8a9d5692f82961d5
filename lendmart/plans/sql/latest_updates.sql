SELECT * FROM loan_updates QUALIFY row_number() OVER (PARTITION BY loan_key ORDER BY changed_at DESC, update_id DESC) = 1

WITH images AS (SELECT DISTINCT * FROM loan_updates UNION ALL BY NAME FROM loans),
changes AS (
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (update_id, changed_at))) AS image FROM images)
    QUALIFY image IS DISTINCT FROM lag(image) OVER (PARTITION BY loan_key ORDER BY changed_at NULLS FIRST, update_id)
)
SELECT loan_key, (row_number() OVER in_order)::INTEGER AS version, * EXCLUDE (loan_key, update_id, changed_at, image),
       update_id, changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM (WITH loans AS (FROM changes) FROM ${loans_in_aud})
WINDOW in_order AS (PARTITION BY loan_key ORDER BY changed_at NULLS FIRST, update_id)

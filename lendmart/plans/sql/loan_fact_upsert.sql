WITH merged AS ${merged_loans}
SELECT * EXCLUDE (change_type), change_type FROM (WITH loans AS (FROM merged) FROM ${loans_in_aud})

WITH headings AS (
    SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS field
    FROM ${csv_records}
    WHERE record_no = 1 AND record_is_sound
),
wanted_names AS (
    SELECT file_id AS owner, position, coalesce(field, '') AS original,
           lower(trim(regexp_replace(original, '[^[:alnum:]]+', '_', 'g'), '_')) AS words,
           CASE WHEN words = '' THEN 'col' WHEN words[1] <= '9' THEN 'col_' || words ELSE words END AS name
    FROM headings
)
SELECT owner AS file_id, position, original, given.name AS column_name
FROM wanted_names JOIN ${unique_names} AS given USING (owner, position)

-- One row per record of each file, the header being record 1; a file without records has one row of nulls.
WITH files AS (
    SELECT * EXCLUDE (content), regexp_replace(content, '^\x{FEFF}', '') AS text,
           regexp_full_match(text, '("([^"]|"")*"|[^",\n]*)((,|\r?\n)("([^"]|"")*"|[^",\n]*))*') AS file_is_sound,
           [regexp_replace(line, '\r?\n$', '') FOR line IN regexp_extract_all(text, '(?:"[^"]*"?|[^"\n])+\n?')] AS lines,
           [line FOR line IN lines IF line <> ''] AS records
    FROM stat_files
),
numbered AS (SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM files)
SELECT file_id, dataset, delivered_at, file_is_sound, record_no, record,
       regexp_full_match(record || ',', '(("([^"]|"")*"|[^",]*),)*') AS record_is_sound,
       [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
FROM files LEFT JOIN numbered USING (file_id)

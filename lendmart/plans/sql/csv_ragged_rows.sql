SELECT file_id, (record_no - 1)::INTEGER AS record_number,
       first(len(r.fields)) OVER (PARTITION BY file_id ORDER BY record_no)::INTEGER AS header_fields,
       len(r.fields)::INTEGER AS fields, record
FROM ${csv_records} AS r
WHERE file_is_sound
QUALIFY len(r.fields) <> header_fields

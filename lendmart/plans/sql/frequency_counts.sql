SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY row_count DESC, freq_code)::INTEGER AS position
FROM (
    SELECT table_name, if(table_name = 'raw_business_structure', frequency, freq) AS freq_code, count(*) AS row_count
    FROM ${raw_rows}
    GROUP BY ALL
)

SELECT kind, value, count(*) AS row_count, if(year(day) BETWEEN 1678 AND 2261, day::DATE::VARCHAR, NULL) AS iso_date
FROM (
    SELECT *, CASE
        WHEN kind = 'number' AND regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND abs(try_cast(text AS DOUBLE)) < 200000 THEN DATE '1899-12-30' + floor(text::DOUBLE)::INTEGER
        WHEN kind NOT IN ('date', 'text') THEN NULL
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([T ](\d\d?:\d\d.*|(\d\d){1,3}([.,]\d+)?(Z|[+-][\d:]+)?))?')
            THEN try_strptime(text[:10], '%Y-%m-%d')
        WHEN regexp_full_match(text, '\d\d?(-[A-Za-z]{3}-| [A-Za-z]{3} |/\d\d?/|-\d\d?-)\d{4}')
             THEN coalesce(try_strptime(text, '%d-%b-%Y'), try_strptime(text, '%d %b %Y'), try_strptime(text, '%d/%m/%Y'),
                           try_strptime(text, '%d-%m-%Y'), try_strptime(text, '%m/%d/%Y'))
    END AS day
    FROM ${stripped_cells}
    WHERE col_idx = 0
)
GROUP BY ALL

WITH RECURSIVE changes AS (
    SELECT * FROM ${industry_means} WHERE measure_label = 'Business Turnover Percentage Change'
),
links AS (
    SELECT region_code, a.industry_code AS one, b.industry_code AS other
    FROM changes a JOIN changes b USING (region_code, month)
    GROUP BY ALL
    HAVING count(*) >= 24 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)
       AND corr(a.value, b.value) >= 0.7
),
reach AS (
    SELECT region_code, industry_code, industry_code AS one FROM changes
    UNION SELECT region_code, industry_code, other FROM reach JOIN links USING (region_code, one)
)
SELECT region_code, industry_code, min(one) AS group_code, count(*) AS group_size
FROM reach
GROUP BY ALL

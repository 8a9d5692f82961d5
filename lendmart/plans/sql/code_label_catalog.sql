WITH labels AS (SELECT * FROM ${series_labels} WHERE code IS NOT NULL),
usual AS (
    SELECT dataset, dimension, code, label AS usual_label
    FROM labels
    WHERE label IS NOT NULL
    GROUP BY dataset, dimension, code, label
    QUALIFY row_number() OVER (PARTITION BY dataset, dimension, code ORDER BY count(*) DESC, label) = 1
)
SELECT dataset, dimension, code, usual_label, count(DISTINCT label) AS label_count, count(*) AS row_count,
       count(*) FILTER (label IS NULL OR label <> usual_label) AS deviating_rows
FROM labels LEFT JOIN usual USING (dataset, dimension, code)
GROUP BY ALL

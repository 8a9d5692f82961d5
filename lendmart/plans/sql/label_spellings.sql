SELECT dataset, dimension, lower(regexp_replace(label, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS folded_label,
       count(DISTINCT label) AS spellings, count(*) AS row_count
FROM ${series_labels}
GROUP BY ALL
HAVING spellings > 1

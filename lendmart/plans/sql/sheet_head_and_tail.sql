SELECT edge, sheet_id, row_idx, rate_date, aud_to_usd,
       row_number() OVER (PARTITION BY edge, sheet_id ORDER BY epoch(rate_date) * way, row_idx * way)::INTEGER AS position
FROM ${sheet_to_wide}, (VALUES ('first', 1), ('last', -1)) AS edges(edge, way)
QUALIFY position <= 3

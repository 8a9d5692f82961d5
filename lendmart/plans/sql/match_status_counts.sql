SELECT fx_match_status, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, fx_match_status)::INTEGER AS position
FROM ${loans_in_aud}
GROUP BY fx_match_status

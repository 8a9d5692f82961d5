SELECT * FROM fx_daily UNPIVOT INCLUDE NULLS (stored FOR column_name IN (COLUMNS(* EXCLUDE (rate_date))))

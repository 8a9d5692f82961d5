SELECT if(column_name = 'aud_twi_index', 'FXRTWI', 'FXR' || upper(column_name[8:])) AS series, column_name
FROM information_schema.columns
WHERE table_name = 'fx_daily' AND column_name <> 'rate_date'

WITH quotes AS ${sheet_quotes} SELECT * FROM ${quotes_by_column}

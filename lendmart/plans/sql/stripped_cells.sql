SELECT *, regexp_replace(value, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text FROM sheet_cells

SELECT *, count(*) OVER (PARTITION BY file_name, folded_header) > 1 AS collides FROM csv_headers

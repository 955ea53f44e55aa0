SELECT file_name, position, clean_header AS column_name,
    CASE WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(*) - 1 AS records, count(*) - 1 - count(cell) AS null_cells
FROM (
    SELECT *, if(is_header, NULL, nullif(cells[position], '')) AS cell
    FROM csv_headers JOIN csv_records USING (file_name)
)
GROUP BY file_name, position, clean_header

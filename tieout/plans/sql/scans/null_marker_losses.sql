SELECT file_name, position, clean_header AS column_name,
    count(cell) - count(marker) AS value_cells, count(*) - 1 - count(cell) AS empty_cells,
    count(marker) AS marker_cells, list_sort(list_distinct(list(marker))) AS markers
FROM (
    SELECT *, if(is_header, NULL, nullif(cells[position], '')) AS cell,
        if(cell IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>',
            'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'), cell, NULL) AS marker
    FROM csv_headers JOIN csv_records USING (file_name)
)
GROUP BY file_name, position, clean_header

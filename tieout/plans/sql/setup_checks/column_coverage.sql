WITH exports AS (
    SELECT * FROM catalogue_sides WHERE flag IN ('LOCAL', 'CSV') AND file_name IN (SELECT file_name FROM local_file)
), present AS (
    SELECT DISTINCT ord, side, folded_header AS column_name, true AS is_present
    FROM exports JOIN csv_headers USING (file_name) WHERE folded_header <> ''
), wanted AS (
    SELECT exports.ord, side, lower(if(side = 'origin', source_column, target_column)) AS column_name,
        bool_or(is_key) AS is_key
    FROM exports JOIN mapping_cells USING (mapping_file)
    WHERE source_column IS NOT NULL AND target_column IS NOT NULL
    GROUP BY ALL
)
SELECT ord, dataset_name, side, column_name,
    CASE WHEN is_key IS NULL THEN 'unmapped' WHEN is_present THEN 'mapped' WHEN is_key THEN 'absent_key' ELSE 'absent'
    END AS coverage
FROM present FULL JOIN wanted USING (ord, side, column_name) JOIN exports USING (ord, side)

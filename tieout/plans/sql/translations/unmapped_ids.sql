WITH inputs AS (
    SELECT 'user' AS lookup, id, id AS source_id FROM app_user
    UNION ALL SELECT 'site', id, org_unit_id FROM app_user
    UNION ALL SELECT 'company', id, group_id FROM org_unit
), checked AS (
    SELECT *, results IS NULL AS is_unmapped,
        is_unmapped AND source_id IS NOT NULL AND id = min(id) OVER (PARTITION BY lookup, source_id) AS is_new_offender
    FROM inputs LEFT JOIN choices USING (lookup, source_id)
)
SELECT lookup, count(id) AS input_rows, count(*) FILTER (is_unmapped) AS unmapped_rows,
    count(*) FILTER (is_new_offender) AS unmapped_values,
    coalesce((list(source_id::TEXT ORDER BY id) FILTER (is_new_offender))[:5], []) AS first_values
FROM (VALUES ('user'), ('site'), ('company')) lookups(lookup) LEFT JOIN checked USING (lookup)
GROUP BY lookup

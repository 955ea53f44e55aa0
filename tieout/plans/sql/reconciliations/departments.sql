WITH e AS (
    SELECT *, upper(replace(trim(dept_name, $SPACE), 'ß', 'ss')) AS name_key,
        [dept_type, record_count::TEXT] AS compared
    FROM origin_departments LEFT JOIN company_keys ON source_id = origin_group_id
), a AS (
    SELECT *, [dept_type, record_count::TEXT] AS compared
    FROM destination_departments LEFT JOIN unprefixed_names ON name = dept_name
)
SELECT coalesce(company_key, a.dest_org_id) AS dest_org_id, coalesce(name_key, clean_name) AS dept_name,
    origin_group_id::TEXT AS _origin_origin_group_id, e.dept_name AS _origin_dept_name,
    e.compared[1] AS dept_type_expected, e.compared[2] AS record_count_expected,
    a.compared[1] AS dept_type_actual, a.compared[2] AS record_count_actual,
    CASE WHEN a.compared IS NULL THEN 'MISSING_IN_DEST' WHEN e.compared IS NULL THEN 'EXTRA_IN_DEST'
        WHEN e.compared IS NOT DISTINCT FROM a.compared THEN 'MATCH' ELSE 'MISMATCH'
    END AS reconciliation_status
FROM e FULL JOIN a ON company_key = a.dest_org_id AND name_key IS NOT DISTINCT FROM clean_name

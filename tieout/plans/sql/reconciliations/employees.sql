WITH e AS (
    SELECT o.*, person_key, site_key, [site_key, email, full_name] AS compared
    FROM origin_employees o
    LEFT JOIN person_keys p ON p.source_id = employee_id
    LEFT JOIN site_keys s ON s.source_id = org_unit_id
), a AS (
    SELECT *, [dest_site_id, email, full_name] AS compared FROM destination_employees
)
SELECT coalesce(person_key, a.person_id) AS person_id,
    employee_id::TEXT AS _origin_employee_id, org_unit_id::TEXT AS _origin_org_unit_id,
    site_key AS dest_site_id_expected, e.email AS email_expected, e.full_name AS full_name_expected,
    dest_site_id AS dest_site_id_actual, a.email AS email_actual, a.full_name AS full_name_actual,
    CASE WHEN a.compared IS NULL THEN 'MISSING_IN_DEST' WHEN e.compared IS NULL THEN 'EXTRA_IN_DEST'
        WHEN e.compared IS NOT DISTINCT FROM a.compared THEN 'MATCH' ELSE 'MISMATCH'
    END AS reconciliation_status
FROM e FULL JOIN a ON person_key = a.person_id

WITH e AS (
    SELECT *, '1' AS compared FROM origin_reasons LEFT JOIN company_keys ON source_id = origin_group_id
), a AS (
    SELECT *, if(is_active, '1', '0') AS compared FROM destination_reasons
)
SELECT coalesce(company_key, a.dest_org_id) AS dest_org_id, coalesce(e.reason_value, a.reason_value) AS reason_value,
    origin_group_id::TEXT AS _origin_origin_group_id, e.compared AS is_active_expected, a.compared AS is_active_actual,
    CASE WHEN a.compared IS NULL THEN 'MISSING_IN_DEST' WHEN e.compared IS NULL THEN 'EXTRA_IN_DEST'
        WHEN e.compared IS NOT DISTINCT FROM a.compared THEN 'MATCH' ELSE 'MISMATCH'
    END AS reconciliation_status
FROM e FULL JOIN a ON company_key = a.dest_org_id AND e.reason_value = a.reason_value

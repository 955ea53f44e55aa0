WITH e AS (
    SELECT *, [flsa_value::TEXT] AS compared FROM flsa_mappings LEFT JOIN site_keys ON source_id = origin_site_id
), a AS (
    SELECT *, [flsa_value::TEXT] AS compared FROM destination_flsa_codes
)
SELECT coalesce(site_key, a.dest_site_id) AS dest_site_id, coalesce(e.flsa_code, a.flsa_code) AS flsa_code,
    origin_site_id::TEXT AS _origin_origin_site_id,
    e.compared[1] AS flsa_value_expected, a.compared[1] AS flsa_value_actual,
    CASE WHEN a.compared IS NULL THEN 'MISSING_IN_DEST' WHEN e.compared IS NULL THEN 'EXTRA_IN_DEST'
        WHEN e.compared IS NOT DISTINCT FROM a.compared THEN 'MATCH' ELSE 'MISMATCH'
    END AS reconciliation_status
FROM e FULL JOIN a ON site_key = a.dest_site_id AND e.flsa_code IS NOT DISTINCT FROM a.flsa_code

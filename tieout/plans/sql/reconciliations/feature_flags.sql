WITH e AS (
    SELECT *, '1' AS compared FROM origin_flags LEFT JOIN site_keys ON source_id = origin_site_id
    WHERE feature_flag = 'shift_swap'
), a AS (
    SELECT dest_site_id, if(feature_flag, '1', '0') AS compared FROM destination_flags
)
SELECT coalesce(site_key, a.dest_site_id) AS dest_site_id, origin_site_id::TEXT AS _origin_origin_site_id,
    e.compared AS feature_flag_expected, a.compared AS feature_flag_actual,
    CASE WHEN a.compared IS NULL THEN 'MISSING_IN_DEST' WHEN e.compared IS NULL THEN 'EXTRA_IN_DEST'
        WHEN e.compared IS NOT DISTINCT FROM a.compared THEN 'MATCH' ELSE 'MISMATCH'
    END AS reconciliation_status
FROM e FULL JOIN a ON site_key = a.dest_site_id

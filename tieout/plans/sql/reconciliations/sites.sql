WITH e AS (
    SELECT *, [upper(replace(trim(name, $SPACE), 'ß', 'ss')), short_code, time_zone] AS compared
    FROM origin_sites LEFT JOIN site_keys ON source_id = origin_site_id
), a AS (
    SELECT dest_site_id, [clean_name, abbreviation, timezone] AS compared
    FROM destination_sites LEFT JOIN unprefixed_names n ON n.name = site_name
)
SELECT coalesce(site_key, a.dest_site_id) AS dest_site_id,
    origin_site_id::TEXT AS _origin_origin_site_id, name AS _origin_name,
    e.compared[1] AS site_name_expected, e.compared[2] AS abbreviation_expected, e.compared[3] AS timezone_expected,
    a.compared[1] AS site_name_actual, a.compared[2] AS abbreviation_actual, a.compared[3] AS timezone_actual,
    CASE WHEN a.compared IS NULL THEN 'MISSING_IN_DEST' WHEN e.compared IS NULL THEN 'EXTRA_IN_DEST'
        WHEN e.compared IS NOT DISTINCT FROM a.compared THEN 'MATCH' ELSE 'MISMATCH'
    END AS reconciliation_status
FROM e FULL JOIN a ON site_key = a.dest_site_id

WITH e AS (
    SELECT *, [if(upper(trim(is_active, $SPACE)) IN ('TRUE', '1'), '1', '0'),
        upper(replace(trim(org_name, $SPACE), 'ß', 'ss')), email_address] AS compared
    FROM keyed_users
), a AS (
    SELECT id, [if(upper(trim(active_flag, $SPACE)) IN ('TRUE', '1'), '1', '0'), clean_name, email] AS compared
    FROM person LEFT JOIN unprefixed_names ON name = organisation_name
)
SELECT coalesce(person_key, a.id) AS id, e.id::TEXT AS _origin_id, is_active AS _origin_is_active,
    org_name AS _origin_org_name, email_address AS _origin_email_address,
    e.compared[1] AS active_flag_expected, e.compared[2] AS organisation_name_expected, e.compared[3] AS email_expected,
    sha256(array_to_string([coalesce(regexp_replace(text, '[\\|]', '\\\0', 'g'), '\N')
        FOR text IN e.compared], '||')) AS _hash_expected,
    a.compared[1] AS active_flag_actual, a.compared[2] AS organisation_name_actual, a.compared[3] AS email_actual,
    sha256(array_to_string([coalesce(regexp_replace(text, '[\\|]', '\\\0', 'g'), '\N')
        FOR text IN a.compared], '||')) AS _hash_actual,
    CASE WHEN a.compared IS NULL THEN 'MISSING_IN_DEST' WHEN e.compared IS NULL THEN 'EXTRA_IN_DEST'
        WHEN e.compared IS NOT DISTINCT FROM a.compared THEN 'MATCH' ELSE 'MISMATCH'
    END AS reconciliation_status
FROM e FULL JOIN a ON person_key = a.id

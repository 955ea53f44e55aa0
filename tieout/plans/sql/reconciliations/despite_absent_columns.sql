WITH e AS (
    SELECT id, person_key, '' AS remarks,
        [if(upper(trim(is_active, $SPACE)) IN ('TRUE', '1'), '1', '0'), NULL] AS compared
    FROM keyed_users
), a AS (
    SELECT id, ['0', notes] AS compared FROM person
)
SELECT coalesce(person_key, a.id) AS id, e.id::TEXT AS _origin_id, remarks AS _origin_remarks,
    e.compared[1] AS can_login_expected, e.compared[2] AS notes_expected,
    a.compared[1] AS can_login_actual, a.compared[2] AS notes_actual,
    CASE WHEN a.compared IS NULL THEN 'MISSING_IN_DEST' WHEN e.compared IS NULL THEN 'EXTRA_IN_DEST'
        WHEN e.compared IS NOT DISTINCT FROM a.compared THEN 'MATCH' ELSE 'MISMATCH'
    END AS reconciliation_status
FROM e FULL JOIN a ON person_key = a.id

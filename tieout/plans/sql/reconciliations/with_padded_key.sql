WITH e AS (
    SELECT person_key, '' AS padding, [email_address] AS compared FROM keyed_users
), a AS (
    SELECT id, external_id, [email] AS compared FROM person
)
SELECT coalesce(person_key, a.id) AS id, coalesce(padding, a.external_id) AS external_id,
    e.compared[1] AS email_expected, a.compared[1] AS email_actual,
    CASE WHEN a.compared IS NULL THEN 'MISSING_IN_DEST' WHEN e.compared IS NULL THEN 'EXTRA_IN_DEST'
        WHEN e.compared IS NOT DISTINCT FROM a.compared THEN 'MATCH' ELSE 'MISMATCH'
    END AS reconciliation_status
FROM e FULL JOIN a ON person_key = a.id AND padding = a.external_id

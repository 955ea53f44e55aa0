SELECT coalesce(person_key, p.id) AS person_id, u.id AS user_id,
    email_address AS email_expected, u.first_name AS first_name_expected, u.last_name AS last_name_expected,
    u.notes AS notes_expected,
    email AS email_actual, p.first_name AS first_name_actual, p.last_name AS last_name_actual, p.notes AS notes_actual,
    CASE WHEN p.id IS NULL THEN 'MISSING_IN_DEST' WHEN u.id IS NULL THEN 'EXTRA_IN_DEST' ELSE 'MISMATCH'
    END AS reconciliation_status
FROM keyed_users u FULL JOIN people p ON p.id = person_key
WHERE u.identity IS DISTINCT FROM p.identity OR u.notes IS DISTINCT FROM p.notes

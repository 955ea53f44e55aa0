SELECT *,
    CASE WHEN coalesce(expected, '') = coalesce(actual, '') THEN 'null_vs_empty'
        WHEN actual IS NULL THEN 'lost'
        WHEN expected IS NULL THEN 'added'
        WHEN trim(expected, $SPACE) = trim(actual, $SPACE) THEN 'white_space'
        WHEN lower(trim(expected, $SPACE)) = lower(trim(actual, $SPACE)) THEN 'letter_case'
        WHEN nfc_normalize(expected) = nfc_normalize(actual) THEN 'unicode_form'
        WHEN starts_with(expected, actual) THEN 'truncated'
        ELSE 'other'
    END AS cause
FROM (
    SELECT user_id, person_id, unnest(['email', 'first_name', 'last_name']) AS column_name,
        unnest(expected) AS expected, unnest(actual) AS actual
    FROM user_audit WHERE reconciliation_status = 'MISMATCH'
)
WHERE expected IS DISTINCT FROM actual

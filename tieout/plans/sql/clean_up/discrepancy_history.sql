WITH moments AS (
    SELECT u.id AS user_id, u.identity AS wanted, l.identity AS state, NULL::TIMESTAMP AS opened_at
    FROM keyed_users u LEFT JOIN loaded_states l ON l.person_id = person_key
    UNION ALL
    SELECT u.id, u.identity, c.identity, changed_at
    FROM keyed_users u JOIN changes c ON c.person_id = person_key
    QUALIFY row_number() OVER (PARTITION BY u.id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT user_id,
        CASE WHEN state IS NULL THEN 'MISSING_IN_DEST'
            WHEN state IS NOT DISTINCT FROM wanted THEN 'MATCH' ELSE 'MISMATCH'
        END AS reconciliation_status,
        opened_at
    FROM moments
    QUALIFY reconciliation_status IS DISTINCT FROM
        lag(reconciliation_status) OVER (PARTITION BY user_id ORDER BY opened_at NULLS FIRST)
)
SELECT *, lead(opened_at) OVER (PARTITION BY user_id ORDER BY opened_at NULLS FIRST) AS closed_at
FROM turns
QUALIFY reconciliation_status <> 'MATCH'

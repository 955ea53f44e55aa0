WITH identities AS (
    SELECT id, [lower(nullif(trim(text, $SPACE), '')) FOR text IN [email_address, first_name, last_name]] AS identity
    FROM app_user
)
SELECT id AS user_id, min(id) OVER same AS first_user_id, count(*) OVER same AS copies
FROM identities
WHERE list_count(identity) = 3
WINDOW same AS (PARTITION BY identity)
QUALIFY copies > 1

WITH owners AS (
    SELECT * FROM keyed_users WHERE person_key IS NOT NULL QUALIFY id = min(id) OVER (PARTITION BY person_key)
)
SELECT DISTINCT person_key AS person_id, o.id AS user_id, if(p.id IS NULL, 'insert', 'update') AS action,
    email_address AS email, o.first_name, o.last_name
FROM owners o LEFT JOIN people p ON p.id = person_key
WHERE p.identity IS DISTINCT FROM o.identity

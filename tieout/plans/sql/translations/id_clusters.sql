WITH RECURSIVE links AS (
    SELECT DISTINCT source_id AS user_id, result FROM entries WHERE lookup = 'user'
), reached(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT r.user_id, back.user_id
    FROM reached r JOIN links forth ON forth.user_id = r.other JOIN links back ON back.result = forth.result
)
SELECT r.user_id, min(other) AS cluster_id, count(DISTINCT other) AS users, count(DISTINCT result) AS persons
FROM reached r JOIN links ON links.user_id = other
GROUP BY r.user_id

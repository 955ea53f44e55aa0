SELECT u.id AS user_id, person_key AS person_id, extracted_at, min(p.loaded_at) AS loaded_at,
    if(count(p.id) > 0, 'ON_TIME', 'OVERDUE') AS verdict
FROM keyed_users u
LEFT JOIN person p ON p.id = person_key
    AND p.loaded_at BETWEEN extracted_at - INTERVAL 5 MINUTES AND extracted_at + INTERVAL 24 HOURS
GROUP BY u.id, person_key, extracted_at

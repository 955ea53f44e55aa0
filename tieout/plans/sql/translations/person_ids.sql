SELECT id AS user_id, person_key AS person_id FROM keyed_users

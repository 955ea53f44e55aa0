SELECT person_id, identity[1] AS email, identity[2] AS first_name, identity[3] AS last_name, change_id AS last_change_id
FROM final_states WHERE identity IS NOT NULL

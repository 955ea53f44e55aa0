WITH owners AS (
    SELECT * FROM keyed_users QUALIFY id = min(id) OVER (PARTITION BY person_key)
)
SELECT person_id, o.id AS user_id, change_id AS last_change_id, changes,
    CASE WHEN o.id IS NULL THEN if(f.identity IS NULL, NULL, 'EXTRA_IN_DEST')
        WHEN f.identity IS NULL THEN 'MISSING_IN_DEST'
        WHEN f.identity IS NOT DISTINCT FROM o.identity THEN 'MATCH' ELSE 'MISMATCH'
    END AS reconciliation_status
FROM final_states f
JOIN (SELECT person_id, count(DISTINCT change_id) AS changes FROM person_change GROUP BY person_id) USING (person_id)
LEFT JOIN owners o ON person_key = person_id

WITH judged AS (
    SELECT u.id AS user_id, coalesce(person_key, f.person_id) AS person_id,
        [CASE WHEN u.id IS NULL THEN if(state IS NULL, NULL, 'EXTRA_IN_DEST')
            WHEN state IS NULL THEN 'MISSING_IN_DEST'
            WHEN state IS NOT DISTINCT FROM u.identity THEN 'MATCH' ELSE 'MISMATCH'
        END FOR state IN [l.identity, f.identity]] AS statuses
    FROM final_states f LEFT JOIN loaded_states l USING (person_id) FULL JOIN keyed_users u ON person_key = f.person_id
)
SELECT user_id, person_id, statuses[1] AS status_before, statuses[2] AS status_after,
    CASE WHEN status_before IS NOT DISTINCT FROM status_after THEN 'unchanged'
        WHEN coalesce(status_after, 'MATCH') = 'MATCH' THEN 'fixed'
        WHEN coalesce(status_before, 'MATCH') = 'MATCH' THEN 'broken'
        ELSE 'changed'
    END AS trend
FROM judged WHERE list_count(statuses) > 0

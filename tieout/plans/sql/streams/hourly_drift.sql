WITH judged AS (
    SELECT changed_at,
        CASE WHEN received_at > changed_at + INTERVAL 24 HOURS THEN 'late'
            WHEN is_delete THEN 'delete'
            WHEN EXISTS (FROM keyed_users u WHERE person_key = person_id AND u.identity IS NOT DISTINCT FROM c.identity)
                THEN 'agreeing'
            ELSE 'drifting'
        END AS kind
    FROM changes c
)
SELECT date_trunc('hour', changed_at) AS hour_start,
    count(*) FILTER (kind = 'agreeing') AS agreeing, count(*) FILTER (kind = 'drifting') AS drifting,
    count(*) FILTER (kind = 'delete') AS deletes, count(*) FILTER (kind = 'late') AS late_changes
FROM judged
GROUP BY hour_start

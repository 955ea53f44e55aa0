SELECT concat_ws(',', if(expected[1] IS DISTINCT FROM actual[1], 'email', NULL),
        if(expected[2] IS DISTINCT FROM actual[2], 'first_name', NULL),
        if(expected[3] IS DISTINCT FROM actual[3], 'last_name', NULL)) AS pattern,
    count(*) AS pairs, count(DISTINCT user_id) AS users, min(user_id) AS example_user_id,
    count(*) / sum(count(*)) OVER () AS share
FROM user_audit WHERE reconciliation_status = 'MISMATCH'
GROUP BY pattern

WITH telling AS (
    SELECT lower(trim(expected[1], $SPACE)) AS address FROM user_audit WHERE reconciliation_status = 'MISSING_IN_DEST'
    GROUP BY address HAVING count(*) = 1 AND address <> ''
)
SELECT person_id, count(*) AS dest_rows,
    CASE WHEN upper(person_id) IN (SELECT upper(result) FROM entries WHERE lookup = 'user') THEN 'in_lookup'
        WHEN count(address) > 0 THEN 'same_email'
        ELSE 'unexplained'
    END AS cause
FROM user_audit LEFT JOIN telling ON address = lower(trim(actual[1], $SPACE))
WHERE reconciliation_status = 'EXTRA_IN_DEST'
GROUP BY person_id

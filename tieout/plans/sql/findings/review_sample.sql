SELECT reconciliation_status,
    row_number() OVER (PARTITION BY reconciliation_status ORDER BY sha256(concat(user_id, ':', person_id)))::INT
        AS sample_rank,
    user_id, person_id
FROM (SELECT DISTINCT reconciliation_status, user_id, person_id FROM user_audit)
QUALIFY sample_rank <= 50

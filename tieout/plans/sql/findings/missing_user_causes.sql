SELECT user_id, person_id AS person_key,
    CASE WHEN upper(person_id) IN (SELECT upper(id) FROM person) THEN 'key_case'
        WHEN user_id IN (SELECT source_id FROM entries JOIN person ON id = result WHERE lookup = 'user')
            THEN 'wrong_entry'
        WHEN person_id IS NOT NULL THEN 'not_loaded'
        WHEN (org_unit_id IN (SELECT id FROM org_unit)) IS NOT TRUE THEN 'no_unit'
        WHEN site_key IS NULL THEN 'site_not_migrated'
        ELSE 'not_in_lookup'
    END AS cause
FROM user_audit WHERE reconciliation_status = 'MISSING_IN_DEST'

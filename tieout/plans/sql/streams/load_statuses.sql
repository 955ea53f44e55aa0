SELECT user_id, person_id, loaded_at, reconciliation_status FROM user_audit

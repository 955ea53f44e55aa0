SELECT reconciliation_status, count(*) AS count FROM user_audit GROUP BY reconciliation_status

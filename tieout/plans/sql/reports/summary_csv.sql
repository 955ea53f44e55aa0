SELECT reconciliation_status, count(*) AS count,
    row_number() OVER (
        ORDER BY list_position(['MATCH', 'MISMATCH', 'MISSING_IN_DEST', 'EXTRA_IN_DEST'], reconciliation_status)
    )::INT AS line_no
FROM user_audit
GROUP BY reconciliation_status

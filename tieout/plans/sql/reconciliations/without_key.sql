SELECT email, first_name, last_name, count(*) FILTER (in_origin) AS origin_rows,
    count(*) FILTER (NOT in_origin) AS dest_rows,
    if(origin_rows > dest_rows, 'MISSING_IN_DEST', 'EXTRA_IN_DEST') AS reconciliation_status
FROM (
    SELECT email, first_name, last_name, false AS in_origin FROM person
    UNION ALL SELECT email_address, first_name, last_name, true FROM app_user
)
GROUP BY email, first_name, last_name
HAVING origin_rows <> dest_rows

SELECT person_id, count(*) FILTER (in_origin) AS origin_rows, count(*) FILTER (NOT in_origin) AS dest_rows,
    if(origin_rows > 1, 'N', origin_rows::TEXT) || ':' || if(dest_rows > 1, 'N', dest_rows::TEXT) AS shape,
    greatest(origin_rows, 1) * greatest(dest_rows, 1) AS audit_rows
FROM (SELECT person_key AS person_id, true AS in_origin FROM keyed_users UNION ALL SELECT id, false FROM person)
GROUP BY person_id
HAVING origin_rows > 1 OR dest_rows > 1

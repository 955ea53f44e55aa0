SELECT person_key AS id, if(upper(trim(is_active, $SPACE)) IN ('TRUE', '1'), '1', '0') AS active_flag,
    upper(replace(trim(org_name, $SPACE), 'ß', 'ss')) AS organisation_name, email_address AS email
FROM keyed_users

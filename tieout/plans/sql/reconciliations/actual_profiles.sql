SELECT id, if(upper(trim(active_flag, $SPACE)) IN ('TRUE', '1'), '1', '0') AS active_flag,
    clean_name AS organisation_name, email
FROM person p LEFT JOIN unprefixed_names ON name = p.organisation_name

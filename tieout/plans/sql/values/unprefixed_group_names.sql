SELECT id, group_name, clean_name FROM org_group LEFT JOIN unprefixed_names ON name = group_name

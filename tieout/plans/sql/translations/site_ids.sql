SELECT id AS user_id, org_unit_id, site_key AS dest_site_id FROM keyed_users

SELECT id AS origin_site_id, group_id AS origin_group_id, company_key AS dest_org_id
FROM org_unit LEFT JOIN company_keys ON source_id = group_id

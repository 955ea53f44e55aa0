SELECT id AS employee_id, org_unit_id, email_address AS email
FROM app_user
WHERE org_unit_id IN (SELECT origin_site_id FROM origin_sites INTERSECT SELECT src_site_id FROM id_lookup)
    AND id NOT IN (SELECT source_id FROM choices WHERE lookup = 'user' AND results > 1)

SELECT DISTINCT p.id AS person_id, home_site_id, site.group_name AS site_name, link.group_id AS parent_id,
    parent.group_name AS parent_name, parent.group_type AS parent_type
FROM person p
LEFT JOIN org_group site ON site.id = home_site_id
LEFT JOIN (SELECT * FROM org_group_map WHERE group_id IS NOT NULL AND deactivation_date IS NULL) link
    ON link.related_group_id = home_site_id
LEFT JOIN org_group parent ON parent.id = link.group_id

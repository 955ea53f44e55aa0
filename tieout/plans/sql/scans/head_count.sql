SELECT group_id AS origin_group_id, employment_status, count(*) AS users, count(DISTINCT org_unit_id) AS units
FROM app_user JOIN org_unit unit ON unit.id = org_unit_id
WHERE employment_status IN ('active', 'inactive') AND created_date <= '2025-12-31'
GROUP BY ALL

WITH children(child_column, parent, orphan_value) AS (
    SELECT 'app_user.org_unit_id', 'org_unit', org_unit_id::TEXT FROM app_user
    UNION ALL SELECT 'unit_setting.org_unit_id', 'org_unit', org_unit_id::TEXT FROM unit_setting
    UNION ALL SELECT 'person.home_site_id', 'org_group', home_site_id FROM person
    UNION ALL SELECT 'person.group_id', 'org_group', group_id FROM person
    UNION ALL SELECT 'org_group_map.related_group_id', 'org_group', related_group_id FROM org_group_map
    UNION ALL SELECT 'group_setting.group_id', 'org_group', group_id FROM group_setting
    UNION ALL SELECT 'id_lookup.dest_person_id', 'person', nullif(trim(dest_person_id, $SPACE), '') FROM id_lookup
), parents(parent, orphan_value) AS (
    SELECT 'org_unit', id::TEXT FROM org_unit
    UNION ALL SELECT 'org_group', id FROM org_group
    UNION ALL SELECT 'person', id FROM person
)
SELECT child_column, orphan_value, count(*) AS row_count
FROM children ANTI JOIN parents USING (parent, orphan_value)
WHERE orphan_value IS NOT NULL
GROUP BY ALL

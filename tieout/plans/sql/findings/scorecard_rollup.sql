WITH placed AS (
    SELECT reconciliation_status AS status, if(user_id IS NULL, audit.group_id, company_key) AS dest_org_id,
        if(user_id IS NULL, home_site_id, site_key) AS dest_site_id
    FROM user_audit audit
    LEFT JOIN org_unit unit ON unit.id = org_unit_id
    LEFT JOIN company_keys ON source_id = unit.group_id
), counts AS (
    SELECT CASE grouping(dest_org_id, dest_site_id) WHEN 0 THEN 'site' WHEN 1 THEN 'company' ELSE 'all' END AS level,
        dest_org_id, dest_site_id,
        count(*) FILTER (status = 'MATCH') AS matches, count(*) FILTER (status = 'MISMATCH') AS mismatches,
        count(*) FILTER (status = 'MISSING_IN_DEST') AS missing, count(*) FILTER (status = 'EXTRA_IN_DEST') AS extra,
        count(*) AS total
    FROM placed GROUP BY ROLLUP (dest_org_id, dest_site_id)
)
SELECT level, dest_org_id, dest_site_id, if(mismatches + missing = 0, 'Passed', 'Failed') AS outcome,
    matches, mismatches, missing, extra, total,
    if(total = 0, 0, round_even(1000 * matches / total, 0) / 10) AS match_pct
FROM counts

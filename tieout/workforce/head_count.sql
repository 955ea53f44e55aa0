-- Staff per company and employment status, and the number of units that they work in.
-- Parameters: statuses is a list of employment statuses; created_by is the last day that counts.
WITH staff AS (
    SELECT org_unit_id, employment_status, count(*) AS users
    FROM app_user
    WHERE array_contains(:statuses, employment_status)
        AND created_date <= :created_by  /* a user without a date is not counted */
    GROUP BY org_unit_id, employment_status
)
SELECT unit.group_id AS origin_group_id, staff.employment_status, sum(staff.users) AS users, count(*) AS units
FROM staff
JOIN org_unit AS unit ON unit.id = staff.org_unit_id
GROUP BY unit.group_id, staff.employment_status;

SELECT unit.group_id AS origin_group_id,
    CASE WHEN unit.id IS NULL THEN 'no_unit'
        WHEN role_id IS NULL THEN 'no_role'
        WHEN pay_code_id IS NULL THEN 'no_pay_code'
        WHEN coalesce(employment_status, '') NOT IN ('active', 'inactive', 'terminated') THEN 'status'
        WHEN coalesce(employment_type, 'agency') IN ('agency', 'contractor') THEN 'worker_type'
        WHEN employment_status = 'terminated' AND (end_date > '2025-01-01') IS NOT TRUE THEN 'left_early'
        WHEN home_org_unit_id IS NOT NULL THEN 'borrowed'
        WHEN created_date IS NULL OR created_date > '2025-12-31' THEN 'created_late'
        ELSE 'in_scope'
    END AS reason,
    count(*) AS users
FROM app_user LEFT JOIN org_unit unit ON unit.id = org_unit_id
GROUP BY ALL

SELECT u.id AS user_id, p.id AS person_id,
    u.pay_rate IS NOT DISTINCT FROM p.pay_rate OR (abs(u.pay_rate - p.pay_rate) <= 0.005) IS TRUE AS pay_ok,
    u.weekly_hours IS NOT DISTINCT FROM p.weekly_hours
        OR (abs(u.weekly_hours - p.weekly_hours) <= 0.001) IS TRUE AS hours_ok,
    created_date IS NOT DISTINCT FROM hire_date OR (abs(created_date - hire_date) <= 1) IS TRUE AS date_ok,
    list_sort(u.skills) IS NOT DISTINCT FROM list_sort(p.skills) AS skills_ok,
    if(pay_ok AND hours_ok AND date_ok AND skills_ok, 'MATCH', 'MISMATCH') AS reconciliation_status
FROM keyed_users u JOIN person p ON p.id = person_key

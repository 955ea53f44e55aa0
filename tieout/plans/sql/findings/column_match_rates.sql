WITH cells AS (
    SELECT unnest(['email', 'first_name', 'last_name', 'pay_rate', 'weekly_hours', 'hire_date', 'skills', 'notes'])
            AS column_name,
        unnest([email_address IS NOT DISTINCT FROM email, u.first_name IS NOT DISTINCT FROM p.first_name,
            u.last_name IS NOT DISTINCT FROM p.last_name, u.pay_rate IS NOT DISTINCT FROM p.pay_rate,
            u.weekly_hours::TEXT IS NOT DISTINCT FROM p.weekly_hours::TEXT,
            created_date IS NOT DISTINCT FROM hire_date, u.skills IS NOT DISTINCT FROM p.skills,
            u.notes IS NOT DISTINCT FROM p.notes]) AS is_equal,
        u.id IS NOT NULL AND p.id IS NOT NULL AS is_pair
    FROM keyed_users u FULL JOIN person p ON p.id = person_key
)
SELECT column_name, count(*) FILTER (is_pair AND is_equal) AS matches,
    count(*) FILTER (is_pair AND NOT is_equal) AS mismatches,
    if(matches + mismatches = 0, 0, round_even(1000 * matches / (matches + mismatches), 0) / 10) AS match_pct
FROM cells
GROUP BY column_name

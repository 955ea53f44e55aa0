SELECT u.id::TEXT AS id, org_unit_id::TEXT AS org_unit_id,
    CASE unit.is_demo WHEN true THEN 'True' WHEN false THEN 'False' END AS is_demo,
    end_date::TEXT AS end_date, extracted_at::TEXT AS extracted_at,
    regexp_replace(pay_rate::TEXT, '0{1,3}$', '') AS pay_rate,
    CASE WHEN isnan(u.weekly_hours) THEN 'NaN'
        WHEN isinf(u.weekly_hours) THEN if(u.weekly_hours > 0, 'Infinity', '-Infinity')
        WHEN u.weekly_hours = 0 OR abs(u.weekly_hours) >= 0.001 AND abs(u.weekly_hours) < 1e7 THEN u.weekly_hours::TEXT
        ELSE regexp_replace(
            [text FOR text IN [printf('%.' || digits || 'E', u.weekly_hours) FOR digits IN range(1, 17)]
                IF text::DOUBLE = u.weekly_hours][1],
            'E\+?(-?)0*', 'E\1')
    END AS weekly_hours,
    to_json(skills)::TEXT AS skills
FROM app_user u LEFT JOIN org_unit unit ON unit.id = u.org_unit_id

SELECT side, raw_value, if(upper(trim(raw_value, $SPACE)) IN ('TRUE', '1'), 1, 0) AS flag, count(*) AS row_count
FROM (
    SELECT 'origin' AS side, is_active AS raw_value FROM app_user
    UNION ALL SELECT 'destination', active_flag FROM person
)
GROUP BY side, raw_value

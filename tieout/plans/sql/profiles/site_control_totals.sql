SELECT dest_site_id, count(*) FILTER (in_origin) AS origin_rows, count(*) FILTER (NOT in_origin) AS dest_rows,
    coalesce(sum(pay_rate) FILTER (in_origin), 0)::DECIMAL(28, 4) AS origin_pay,
    coalesce(sum(pay_rate) FILTER (NOT in_origin), 0)::DECIMAL(28, 4) AS dest_pay,
    (dest_pay - origin_pay)::DECIMAL(28, 4) AS pay_difference,
    origin_rows = dest_rows AND pay_difference = 0 AS balanced
FROM (
    SELECT site_key AS dest_site_id, pay_rate, true AS in_origin FROM keyed_users
    UNION ALL SELECT home_site_id, pay_rate, false FROM person
)
GROUP BY dest_site_id
